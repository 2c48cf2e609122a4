"""Order-level rules tested against hand-computed cases. Invalid payloads are synthetic."""

import pytest
from pyspark.sql.functions import concat_ws

from orderloom.operators.decoding import decode_orders
from orderloom.operators.enrichment import enrich_orders, total_orders
from orderloom.operators.routing import route_payments
from orderloom.operators.stock import (
    decode_stock_updates,
    encode_stock_updates,
    extract_item_ids,
    select_items,
)
from orderloom.operators.validation import accepted, repair_orders, validate_orders
from orderloom.orders.raw import payment_history
from orderloom.schemas import PAYMENT_COLUMNS
from tests.support import to_multiset, collect_dicts, messages, payload

NULL_ADDRESS_FIELDS = (None,) * 5


def process_payloads(spark, payloads, **options) -> list[dict]:
    orders = validate_orders(decode_orders(messages(spark, payloads)), **options)
    return collect_dicts(extract_item_ids(enrich_orders(orders)), "message_id")


def test_valid_order_produces_one_payment_and_one_stock_update(spark):
    orders = enrich_orders(
        accepted(validate_orders(decode_orders(messages(spark, [payload()]))))
    )
    payments = route_payments(orders)
    address = ("742", "Alder Terrace", " Springfield", "IL", "62704")

    assert "customer_time" not in orders.columns
    assert tuple(payments["USD"].columns) == PAYMENT_COLUMNS
    assert list(to_multiset(payments["USD"])) == [
        (1, (address,), "Ann", "Lee", "192.0.2.1", 15.75)
    ]
    assert payments["EUR"].isEmpty() and payments["GBP"].isEmpty()
    update = encode_stock_updates(extract_item_ids(select_items(orders))).first()
    assert update.payload == '{"order_id":1,"items_list":[7,3]}'


def test_enrichment_can_retain_customer_time(spark):
    orders = enrich_orders(decode_orders(messages(spark, [payload()])), drop_time=False)
    assert orders.first().customer_time == "2024-04-01 00:00:00"


def test_customer_name_parsing(spark):
    cases = {
        "Ann Lee": ("Ann", "Lee"),
        "Ann Marie Lee": ("Ann", "Marie"),
        "Dr. Ann Lee": ("Dr.", "Ann"),
        "Ann  Lee": ("Ann", ""),
        " Ann Lee": ("", "Ann"),
        "Ann ": ("Ann", ""),
        "Zoë Müller": ("Zoë", "Müller"),
        **dict.fromkeys(["Ann", "Ann\tLee", "Ann Lee", "", None, 42], "bad_name"),
    }
    payloads = [payload(customer_name=name) for name in cases] + [
        payload(["customer_name"])
    ]
    actual = [
        row["reject_reason"] or (row["customer_firstname"], row["customer_lastname"])
        for row in process_payloads(spark, payloads)
    ]
    assert actual == [*cases.values(), (" ", " ")]


def test_address_parsing(spark):
    cases = {
        "12 Oak St Apt. 4, Rye, NY 10001-2345": (
            "12",
            "Oak St Apt. 4",
            " Rye",
            "NY",
            "10001-2345",
        ),
        "10 High St, London, UK SW1A 2AA": (
            "10",
            "High St",
            " London",
            "UK",
            "SW1A 2AA",
        ),
        "5 Elm St, Albany, New York 12207": (
            "5",
            "Elm St",
            " Albany",
            "New",
            "York 12207",
        ),
        "5 Elm St,Reno,NV 89501 US": ("5", "Elm St", "Reno", "89501", "US"),
        "5 Elm St, Reno,  NV 89501": ("5", "Elm St", " Reno", "", "NV 89501"),
        "PSC 1234, Box 5678 APO AE 09012": (" ", "PSC", " ", "1234", "PSC 123"),
        "Unit 4521 Box 8890, DPO AP 96278": (" ", "Unit", " ", "4521", "Unit 45"),
        "12 Oak St\nReno, NV 89501": (" ", "12", " ", "Oak", "12 Oak "),
        "🏠 12 Oak, Reno": (" ", "🏠", " ", "12", "🏠 12 Oa"),
        "A B,CDEF": (" ", "A", " ", "B", "A B,CDE"),
        "A B,CDE": (" ", "A", " ", "B", ""),
        "A B,C": (" ", "A", " ", "B", "A "),
        " ,": (" ", "", " ", "", " ,"),
        "Springfield, IL 62704": NULL_ADDRESS_FIELDS,
        "USNS Hope FPO AP 96601": NULL_ADDRESS_FIELDS,
        "1 A St, Apt 2, Reno, NV 89501": NULL_ADDRESS_FIELDS,
        "": NULL_ADDRESS_FIELDS,
        "5 Elm St, Reno,NV 89501": "bad_address",
        "5 Elm St, Reno, NV": "bad_address",
        "5 Elm St, Reno,": "bad_address",
        "Rosewood, Reno, NV 89501": "bad_address",
        None: "bad_address",
        5: "bad_address",
    }
    payloads = [payload(order_address=address) for address in cases] + [
        payload(["order_address"])
    ]
    actual = [
        row["reject_reason"] or tuple(row["order_address"][0].values())
        for row in process_payloads(spark, payloads)
    ]
    assert actual == [*cases.values(), "bad_address"]


def test_totals_unrounded_rounded_and_with_charges(spark):
    cases = [
        ([{"price": 10.25}, {"price": 5.5}], (15.75, 15.75, 21.25)),
        ([{"price": 0.1}, {"price": 0.2}], (0.30000000000000004, 0.3, 5.8)),
        ([{"price": 2.675}], (2.675, 2.67, 8.18)),
        ([{"price": 2.665}], (2.665, 2.67, 8.16)),
        ([{"price": 0.125}], (0.125, 0.12, 5.62)),
        ([{"price": 10}, {"price": -2.5}], (7.5, 7.5, 13.0)),
        ([{"price": 2.0, "quantity": 3}, {"id": 1}], (2.0, 2.0, 7.5)),
        ([], (0.0, 0.0, 5.5)),
    ]
    orders = decode_orders(
        messages(spark, [payload(order_items=items) for items, _ in cases])
    )
    orders = total_orders(total_orders(orders), rounded=False, into="raw")
    rows = collect_dicts(
        total_orders(orders, include_charges=True, into="gross"), "message_id"
    )
    assert [(row["raw"], row["cost_total"], row["gross"]) for row in rows] == [
        totals for _, totals in cases
    ]


def test_item_id_extraction_and_validation(spark):
    cases = [
        ([{"id": 7}, {"id": 3}, {"id": 7}], [7, 3, 7]),
        ([{"id": 7}, {"name": "no id"}], [7]),
        ([{"id": 7}, {"id": None}], [7, None]),
        ([{"id": "7"}, {"id": 3.0}], [7, 3]),
        ([], []),
        ([{"id": "SKU-7"}], "bad_id"),
        ([{"price": None}], "bad_items"),
        ([{"price": "1.5"}], "bad_items"),
        ([{"price": True}], "bad_items"),
        ([{"price": 1.5}, 7], "bad_items"),
        ([None], "bad_items"),
        (None, "bad_items"),
        ({}, "bad_items"),
        ("[]", "bad_items"),
    ]
    rows = process_payloads(spark, [payload(order_items=items) for items, _ in cases])
    assert [row["reject_reason"] or row["items_list"] for row in rows] == [
        ids for _, ids in cases
    ]


def test_order_id_parsing(spark):
    cases = {
        **dict.fromkeys(["7", "7.0", "0.7e1", '"7"', '"007"'], 7),
        "-7": -7,
        "null": None,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["7.5", "true", '"-7"', '" 7"', '"7\\n"', '"7.0"', '""', "[7]"], "bad_id"
        ),
        **dict.fromkeys(
            [str(2**63), f'"{2**63}"', "9.223372036854775808e18", "1e400"], "bad_id"
        ),
    }
    payloads = [
        payload(order_id="ID").replace(b'"ID"', raw_id.encode()) for raw_id in cases
    ]
    rows = process_payloads(spark, payloads)
    assert [row["reject_reason"] or row["order_id"] for row in rows] == list(
        cases.values()
    )


def test_stock_update_requires_item_id_list(spark):
    unreadable = (False, None, None)
    cases = {
        b'{"order_id": 1, "items_list": [7, null, 7]}': (True, 1, [7, None, 7]),
        b'{"order_id": "1", "items_list": [7.0], "other": 1}\n': (True, 1, [7]),
        b'{"items_list": []}': (True, None, []),
        b'{"order_id": 1}': unreadable,
        b'{"order_id": 1, "items_list": null}': unreadable,
        b'{"order_id": 1, "items_list": [7], "items_list": 7}': unreadable,
        b'{"order_id": 1, "items_list": [7.5]}': unreadable,
        b'{"order_id": true, "items_list": [7]}': unreadable,
        b'{"items_list": [7]}{}': unreadable,
    }
    rows = collect_dicts(decode_stock_updates(messages(spark, cases)), "message_id")
    actual = [(row["readable"], row["order_id"], row["items_list"]) for row in rows]
    assert actual == list(cases.values())


def test_only_single_strict_json_object_is_well_formed(spark):
    malformed = [
        *(b"", b"null", b'{"order_id": 1', b"{'order_id': 1}", b'[{"order_id": 1}]'),
        b'{"a":"\xff"}',
        *(
            b'{"a": NaN}',
            b'{"a": 01}',
            b'{"a": 1,}',
            b"{} x",
            b"{}{}",
            b"{},{}",
            b"{}]",
            b"{},1]",
        ),
        *(b"\xef\xbb\xbf{}", b"{}\x0c", b"/* note */{}", b"[" * 100_000),
    ]
    well_formed = [b"{}", b" \t\r\n{}\r\n", b'{"a": {"b": 1, "b": 2}, "a": "]"}']
    rows = collect_dicts(
        decode_orders(messages(spark, malformed + well_formed)), "message_id"
    )
    assert [row["payload"] for row in rows if row["well_formed"]] == well_formed


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    duplicate_keys = (
        b'{"order_currency": "XXX", "order_currency": "EUR", "Order_Currency": "GBP"}'
    )
    assert (
        decode_orders(messages(spark, [duplicate_keys])).first().order_currency == "EUR"
    )


# Each case is a payload and its reject reason in the full, payments-only and stock-only jobs.
REQUIRED_FIELD_CASES = [
    (payload(order_id=None, customer_ip=None, order_currency=None), None, None, None),
    (payload(["customer_time", "cost_tax"]), None, None, None),
    (payload(["order_id"]), "missing_order_id", "missing_order_id", "missing_order_id"),
    (
        payload(["order_id"], order_currency="JPY"),
        "missing_order_id",
        None,
        "missing_order_id",
    ),
    (payload(["order_items"]), "missing_items", None, "missing_items"),
    (payload(["order_currency"]), "missing_currency", "missing_currency", None),
    (payload(["customer_ip"]), "missing_ip", "missing_ip", None),
    (payload(["customer_ip"], order_currency="usd"), None, None, None),
    (payload(order_items=[{"id": 1.5}]), "bad_id", None, "bad_id"),
    (payload(order_id="W-1", order_currency="JPY"), "bad_id", "bad_id", "bad_id"),
    (payload(["order_id"], customer_name="Ann", order_address=None), *["bad_name"] * 3),
]


@pytest.mark.parametrize(
    "job, needs", [(1, {}), (2, {"stock": False}), (3, {"currencies": ()})]
)
def test_required_fields_depend_on_job_outputs(spark, job, needs):
    rows = process_payloads(spark, [case[0] for case in REQUIRED_FIELD_CASES], **needs)
    assert [row["reject_reason"] for row in rows] == [
        case[job] for case in REQUIRED_FIELD_CASES
    ]


def test_routing_requires_exact_currency_match(spark):
    codes = ["USD", "EUR", "GBP", "JPY", "usd", "USD ", "", None]
    payloads = [
        payload(order_id=index, order_currency=code) for index, code in enumerate(codes)
    ]
    payments = route_payments(enrich_orders(decode_orders(messages(spark, payloads))))
    actual = {
        code: [row.order_id for row in df.collect()] for code, df in payments.items()
    }
    assert actual == {"USD": [0], "EUR": [1], "GBP": [2]}


def test_payment_history_matches_unicode_escaped_currency(spark):
    variants = [b"GBP", rb"\u0047BP", rb"GB\u0050", rb"\u0047\u0042\u0050", b"EUR"]
    payloads = [payload().replace(b"USD", variant) for variant in variants]
    payloads += [payload(customer_name="GBP Ltd"), payload(order_currency="€")]
    assert payment_history(messages(spark, payloads), "GBP").count() == 4
    assert payment_history(messages(spark, payloads), "€").count() == 1


def test_repair_applies_defaults_without_masking_other_errors(spark):
    payloads = [
        payload(customer_name="Ann"),
        payload(["order_address"], customer_name=42),
        payload(["order_items"], customer_name=None),
    ]
    orders = validate_orders(repair_orders(decode_orders(messages(spark, payloads))))
    repaired_df = enrich_orders(orders).select(
        "reject_reason",
        concat_ws("|", "customer_firstname", "customer_lastname"),
        "shape",
    )
    assert set(to_multiset(repaired_df)) == {
        (None, "Ann|", "three_part"),
        (None, " | ", "unrecognised"),
        ("missing_items", " | ", "three_part"),
    }
