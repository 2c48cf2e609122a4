"""Small tables dense in edge cases: ties, boundary values, nulls, duplicates and hot keys.

All data is synthetic, and the malformed payloads are intentional.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from orderloom.schemas import ADDRESS_FIELDS
from tests.support import ORDER, payload

NAMES = [
    *(
        "Ann Lee",
        "Ann Lea",
        "Anne Lee",
        "ann lee",
        "Dr. Ann Lee",
        "Ann  Lee",
        " Ann Lee",
        "Ann ",
    ),
    *(
        "Zoë Müller",
        "Zoë Müller",
        "𠮷田 花",
        "ｱ田 花",
        "Ann",
        "Ann\tLee",
        "",
        " ",
        None,
    ),
]
ADDRESSES = [
    "12 Oak St Apt. 4, New York, NY 10001-2345",
    "10 High St, London, UK SW1A 2AA",
    "5 Elm St,Reno,NV 89501 US",
    "5 Elm St, Reno,  NV 89501",
    "5 Elm St, Reno,x NV 89501",
    "5 Elm St, Reno, NV 89501",
    "5 Elm St, Reno,NV 89501",
    "Rosewood, Reno, NV 89501",
    "PSC 1234, Box 5678 APO AE 09012",
    "🏠 12 Oak St\nReno, NV 89501",
    "1 A St, Apt 2, Reno, NV 89501",
    *("A B,CDE", "A B,C", " ,", ",,", " ,,  ", "Springfield, IL 62704", "", None),
]
CURRENCIES = [
    *["USD"] * 6,
    *["EUR"] * 3,
    "GBP",
    "GBP",
    "JPY",
    "usd",
    " Eur ",
    "uſd",
    "",
    None,
]
IPS = [*(f"192.0.2.{host}" for host in range(40)), "2001:db8::1", "", None]
PRICES = [
    *(2.675, 2.665, 0.125, 0.375, 0.1, 0.2, 0.005),
    *(10.0, 10.0, 20.0, 5.0, -2.5, 0.0, 999.995, None),
]
ITEM_IDS = [*range(-2, 10), 63, 64, 2**63 - 1, -(2**63), None]
CUSTOMER_TIMES = [
    *(
        "2024-02-30 00:00:00",
        "2024-04-07 24:00:00",
        "2024-04-07 23:59:60",
        "2024-4-7 1:02:03",
    ),
    *("2024-04-07T23:00:00Z", "2024-04-07 23:00:00\n", "0000-01-01 00:00:00"),
    *("0001-01-01 00:00:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59", "", None),
]
EDGE_CASE_VALUES = [
    *(None, True, 7, 7.0, 7.5, -7),
    *("7", "007", "-7", " 7", "7\n", "٧", ""),
    *(2**63, [], [7], {}),
]
MALFORMED_PAYLOADS = [
    *(b"", b" ", b"null", b"17", b"[]", b"{}", b'{"order_id": 1', b"{'order_id': 1}"),
    *(b'{"a": NaN}', b'{"a": 1,}', b'{"a": "\xff"}', b'{"a": "\xed\xa0\x80"}'),
    b'{"a": "line\nbreak"}',
    *(
        payload() + suffix
        for suffix in (b" x", b"{}", b",{}", b"]", b",1]", b"\x00", b"\r\n\t ")
    ),
    b"\r\n" + json.dumps(ORDER, indent=1).encode(),
    b'{"order_currency": "XXX", "order_items": 1, ' + payload()[1:],
    payload()[:-1]
    + b', "order_items": [{"id": 1, "price": "x", "id": 2, "price": 1e1}]}',
    payload().replace(b"order_id", b"order_\\u0069d").replace(b": 1,", b": 1e3,"),
]
# Time gaps that put events on, just inside and just outside session and window boundaries.
GAPS = [
    *(timedelta(0), timedelta(0), timedelta(seconds=1), timedelta(microseconds=1)),
    *(timedelta(minutes=minutes) for minutes in (10, 10, 20, 30, 30, 60)),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    archive = _simulate_delivery(
        rng, _make_orders(rng, 420), datetime(2023, 11, 20, tzinfo=UTC), 1_000
    )
    messages = _simulate_delivery(
        rng,
        _make_orders(rng, 300),
        datetime(2024, 4, 5, tzinfo=UTC),
        1_410,
        _as_message,
    )
    messages += _simulate_delivery(
        rng, _with_payloads(MALFORMED_PAYLOADS), datetime(2024, 4, 8, tzinfo=UTC), 3_000
    )
    updates = [_make_stock_update(rng) for _ in range(300)] + MALFORMED_PAYLOADS
    return {
        "order_archive": archive,
        "order_messages": messages,
        **{f"{code}_payments": _payments(rng) for code in ("usd", "eur", "gbp")},
        "stock_messages": _simulate_delivery(
            rng, _with_payloads(updates), datetime(2024, 3, 8, tzinfo=UTC), 5_000
        ),
        "stock_levels": [
            {
                "item_id": item_id,
                "item_name": rng.choice(["bolt", "ring", None]),
                "list_price": rng.choice([10.0, 10.0, 0.25, 0.0, -1.0, None]),
                "on_hand": rng.choice([-3, 0, 1, 9, 20, 25, 10_000, None]),
            }
            for item_id in [*ITEM_IDS[2:-1], 500]
        ],
        "currency_rates": [
            {"rate_date": date(2023, 11, day), "currency": code, "usd_rate": rate}
            for day, code, rate in [
                (1, "JPY", 0.0075),
                (22, "EUR", 1.5),
                (25, "EUR", 1.1),
                (29, "GBP", 1.25),
                (21, "USD", 2.0),
            ]
        ],
    }


def _skewed_choice(rng: random.Random, hot_value, other_values: list):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _make_orders(rng: random.Random, count: int) -> list[dict]:
    names = NAMES + [
        f"Kim {stem}{number}" for stem in ("Ash", "Birch") for number in range(45)
    ]
    orders = []
    for _ in range(count):
        order = {
            "order_id": _skewed_choice(rng, 1, [*range(150), *[None] * 9]),
            "customer_name": _skewed_choice(
                rng, NAMES[0], rng.choice([NAMES, names, names])
            ),
            "customer_ip": _skewed_choice(rng, "203.0.113.77", IPS),
            "customer_time": rng.choice(CUSTOMER_TIMES),
            "order_address": _skewed_choice(rng, ADDRESSES[0], ADDRESSES),
            "order_currency": rng.choice(CURRENCIES),
            "order_items": _items(rng),
            "cost_shipping": rng.choice(PRICES),
            "cost_tax": rng.choice(PRICES),
        }
        if orders and rng.random() < 0.2:
            order = orders[-1] | {"order_id": order["order_id"]}
        elif rng.random() < 0.1:
            order = ORDER | {"order_id": order["order_id"]}
        orders.append(order)
    return orders


def _items(rng: random.Random) -> list | None:
    if rng.random() < 0.05:
        return None
    ids = [_skewed_choice(rng, 7, ITEM_IDS) for _ in range(rng.randrange(5))]
    if rng.random() < 0.03:
        ids += rng.sample(range(100, 220), rng.randrange(35, 90))
    items = [
        {"id": item_id, "name": "part", "price": rng.choice(PRICES)} for item_id in ids
    ]
    return items + [None] * (rng.random() < 0.05)


def _as_message(rng: random.Random, order: dict, published: datetime) -> dict:
    lag = timedelta(seconds=rng.choice([-1, 0, 59, 60, 3_599, 3_600, 86_399, 86_400]))
    fields = {
        key: value
        for key, value in order.items()
        if value is not None or rng.random() < 0.5
    }
    if rng.random() < 0.7:
        fields["customer_time"] = f"{published - lag:%Y-%m-%d %H:%M:%S}"
    if order["order_items"]:
        fields["order_items"] = [
            _corrupt_item(rng, item) for item in order["order_items"]
        ]
    if rng.random() < 0.25:
        fields[rng.choice(["order_id", *ORDER])] = rng.choice(EDGE_CASE_VALUES)
    if rng.random() < 0.25:
        fields.pop(rng.choice(list(ORDER)), None)
    return {
        "ordering_key": rng.choice(["shop-1", "shop-2", "", None]),
        "payload": json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode(),
    }


def _corrupt_item(rng: random.Random, item: dict | None) -> dict | None:
    if item is None:
        return None
    corrupted = {
        key: value
        for key, value in item.items()
        if value is not None or rng.random() < 0.3
    }
    if rng.random() < 0.05:
        corrupted[rng.choice(["id", "id", "name", "price"])] = rng.choice(
            EDGE_CASE_VALUES
        )
    return corrupted


def _make_stock_update(rng: random.Random) -> bytes:
    update = {
        "order_id": _skewed_choice(rng, 1, [*range(120), *EDGE_CASE_VALUES]),
        "items_list": [
            _skewed_choice(rng, 7, ITEM_IDS) for _ in range(rng.randrange(6))
        ],
    }
    if rng.random() < 0.1:
        update["items_list"].append(rng.choice(EDGE_CASE_VALUES))
    if rng.random() < 0.05:
        update["items_list"] = rng.choice(EDGE_CASE_VALUES)
    if rng.random() < 0.05:
        update.pop(rng.choice(list(update)))
    return json.dumps(update).encode()


def _with_payloads(payloads: list[bytes]) -> list[dict]:
    return [{"payload": content} for content in payloads]


def _simulate_delivery(
    rng: random.Random,
    records: list[dict],
    start: datetime,
    first_id: int,
    convert=None,
) -> list[dict]:
    """Assign message IDs and publish times, add redeliveries including a hot key, and shuffle."""
    ids = rng.sample(range(first_id, first_id + len(records)), len(records))
    rows, published = [], start
    for message_id, record in zip(ids, records):
        published += timedelta(days=2) if rng.random() < 0.02 else rng.choice(GAPS)
        fields = convert(rng, record, published) if convert else record
        rows.append({"message_id": message_id, "publish_time": published, **fields})
    rows += rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _payments(rng: random.Random) -> list[dict]:
    def make_address() -> dict:
        return {
            name: rng.choice(["NV", " NV", "\tNV", " ", "", None])
            for name in ADDRESS_FIELDS
        }

    addresses = [[], [None], *([make_address()] for _ in range(12))]
    addresses.append([*addresses[-1], make_address()])
    rows = [
        {
            "order_id": _skewed_choice(rng, 1, [*range(0, 400, 3), *[None] * 20]),
            "order_address": rng.choice(addresses),
            "customer_firstname": rng.choice([*"ABCDEFGHIJKLMNOPQRS𠮷ｱ\t ", "", None]),
            "customer_lastname": rng.choice([*"abcdefghijklmnop", "  ", None]),
            "customer_ip": rng.choice(IPS),
            "cost_total": rng.choice([*PRICES, -0.125, -0.001, 1.005]),
        }
        for _ in range(200)
    ]
    return rows + rng.choices(rows, k=40)
