"""Property-based tests that use Python's JSON parser and rounding as the reference."""

import json
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderloom.functions.money import round_amount, to_cents
from orderloom.operators.decoding import decode_orders
from orderloom.operators.stock import decode_stock_updates, encode_stock_updates
from orderloom.schemas import ORDER_FIELDS
from tests.support import collect_dicts, messages, payload

# Each example is a whole table, since a Spark job's overhead exceeds the cost of a thousand rows.
table_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

ids = st.none() | st.integers(-(2**63), 2**63 - 1)
scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.integers(0, 2**64).map(str)
    | st.text(max_size=6)
)
item_lists = st.lists(
    scalars | st.dictionaries(st.sampled_from(["id", "name", "price"]), scalars)
)
members = st.lists(
    st.tuples(st.sampled_from([*ORDER_FIELDS, "other"]), scalars | item_lists)
)


def as_object(pairs) -> bytes:
    return (
        "{" + ", ".join(f'"{key}": {json.dumps(value)}' for key, value in pairs) + "}"
    ).encode()


def parse_json_object(content: bytes) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            content.decode(), parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def read_id(value):
    is_digits = isinstance(value, str) and value.isascii() and value.isdigit()
    if (
        is_digits
        or type(value) is int
        or (type(value) is Decimal and value == int(value))
    ):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def read_text(value):
    return value if isinstance(value, str) else None


def read_number(value):
    return float(value) if type(value) in (int, Decimal) else None


def read_item(item):
    item = item if isinstance(item, dict) else {}
    return (
        read_id(item.get("id")),
        read_text(item.get("name")),
        read_number(item.get("price")),
    )


def assert_decoded_like_python(spark, payloads):
    rows = collect_dicts(
        decode_orders(messages(spark, payloads), item_names=True), "message_id"
    )
    assert len(rows) == len(payloads)
    for row, content in zip(rows, payloads):
        document = parse_json_object(content)
        assert row["well_formed"] == (document is not None), content
        order = dict.fromkeys(ORDER_FIELDS) | (document or {})
        assert row["order_id"] == read_id(order["order_id"]), content
        for key in ORDER_FIELDS[1:6]:
            assert row[key] == read_text(order[key]), content
        for key in ("cost_shipping", "cost_tax"):
            assert row[key] == read_number(order[key]), content
        if isinstance(order["order_items"], list):
            actual = [
                (item["id"], item["name"], item["price"]) for item in row["order_items"]
            ]
            assert actual == list(map(read_item, order["order_items"])), content
        else:
            assert row["order_items"] is None, content


@table_settings
@given(
    st.lists(members.map(as_object) | st.binary(max_size=12), min_size=30, max_size=60)
)
def test_decoding_matches_python(spark, payloads):
    assert_decoded_like_python(spark, payloads)


def test_decoding_matches_python_on_complete_order_with_one_edge_case_value(spark):
    values = [
        *(
            "null",
            "true",
            "false",
            "7",
            "-0",
            "7.50",
            "1e3",
            "-1E-7",
            "1e999",
            "-1e999",
            "9" * 40,
        ),
        *(
            '"7"',
            '"true"',
            '"NaN"',
            '"Infinity"',
            '""',
            '"[7]"',
            '"\\"7"',
            "[]",
            "[7]",
            "{}",
        ),
    ]
    template = '"order_items": [{"id": 1, "name": "bolt", "price": 2, "%s": %s}]'
    keys = [*ORDER_FIELDS, "_seal", "_misfit"]
    extra_fields = [f'"{key}": {value}' for key in keys for value in values]
    extra_fields += [
        template % (key, value) for key in ("id", "name", "price") for value in values
    ]
    prepended = [
        b"{" + field.encode() + b", " + payload()[1:] for field in extra_fields
    ]
    appended = [
        payload()[:-1] + b", " + field.encode() + b"}" for field in extra_fields
    ]
    # Trailing whitespace routes a payload to the fallback parser.
    assert_decoded_like_python(
        spark, [*prepended, *appended, *(content + b"\n" for content in appended)]
    )


def test_decoding_detects_trailing_data_after_complete_order(spark):
    suffixes = [
        b"}",
        b" {}",
        b",{}",
        payload(),
        b', "other": {}',
        b', "_seal": 0}',
        b"],[{}",
    ]
    assert_decoded_like_python(spark, [payload() + suffix for suffix in suffixes])


def test_decoding_matches_python_on_corruption_at_every_offset(spark):
    # A synthetic order, deliberately corrupted at each byte offset in turn.
    valid = payload(customer_name="Zoë Lee")
    replacements = [b"", *(bytes([byte]) for byte in b'"\\,:{}[]0-. \n\x00\xc3')]
    payloads = [
        valid[:i] + bad + valid[i + 1 :]
        for i in range(len(valid))
        for bad in replacements
    ]
    assert_decoded_like_python(spark, payloads + [valid[:i] for i in range(len(valid))])


@table_settings
@given(st.lists(st.tuples(ids, st.lists(ids)), min_size=30, max_size=60))
def test_stock_update_encoding_round_trips(spark, updates):
    int64 = pa.int64()
    schema = pa.schema(
        {"number": int64, "order_id": int64, "items_list": pa.list_(int64)}
    )
    table = pa.table([range(len(updates)), *zip(*updates)], schema)
    encoded_df = encode_stock_updates(spark.createDataFrame(table)).select(
        "number", "payload"
    )
    rows = collect_dicts(decode_stock_updates(encoded_df), "number")
    assert [(row["order_id"], row["items_list"]) for row in rows] == updates
    assert [tuple(json.loads(row["payload"]).values()) for row in rows] == updates


def test_rounding_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    ties = [
        (2 * rng.randrange(10 ** rng.randrange(1, 18)) + 1) / 200 for _ in range(20_000)
    ]
    amounts = [thousandths / 1000 for thousandths in range(50_000)] + [
        5e-324,
        2.0**46,
        2.0**53,
    ]
    amounts += [
        math.nextafter(tie, target) for tie in ties for target in (0, tie, math.inf)
    ]
    amounts += [-amount for amount in amounts]
    amount = col("amount")
    df = spark.createDataFrame(pa.table({"amount": amounts})).select(
        amount, round_amount(amount).alias("rounded"), to_cents(amount).alias("cents")
    )
    for row in collect_dicts(df):
        assert row["rounded"] == round(row["amount"], 2)
        assert row["cents"] == Decimal(row["amount"] * 100).to_integral_value(
            ROUND_HALF_UP
        )


def test_to_cents_returns_null_for_non_finite_or_overflowing_amounts(spark):
    amounts = spark.createDataFrame(
        pa.table({"amount": [math.inf, -math.inf, math.nan, 1e300]})
    )
    rows = amounts.select(to_cents(round_amount(col("amount")))).collect()
    assert [cents for (cents,) in rows] == [None] * 4
