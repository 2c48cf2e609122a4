"""Tests for payloads that exceed the limits of Spark's JSON parser. All payloads are synthetic."""

import json
import random

from orderloom.operators.decoding import decode_orders
from orderloom.operators.stock import decode_stock_updates
from orderloom.operators.validation import validate_orders
from tests.support import collect_dicts, messages, payload

UPDATE = b'{"order_id": 1, "items_list": [7]}'

# JSON members that no job reads, mapped to whether they are valid JSON.
UNKNOWN_MEMBERS = {
    f'"{"k" * 50_001}": 1': True,
    f'"{"😀" * 25_001}": 1': True,
    f'"{"k" * 50_001}\\x": 1': False,
    f'"x": {"9" * 1_001}': True,
    f'"x": -0.{"9" * 1_001}e-{"0" * 1_001}1': True,
    f'"x": 0{"9" * 1_001}': False,
    f'"x": {"[" * 1_001}{"]" * 1_001}': True,
    '"x": ' + '{"a": [1, ' * 6_000 + '"]"' + "]}" * 6_000: True,
    f'"x": {"[" * 1_001}{"]" * 1_000}': False,
    f'"x": {"[" * 1_001}1,{"]" * 1_001}': False,
    f'"x": {"[" * 1_001}}}{"]" * 1_000}': False,
    '"x": [1e1, 1e1.5]': False,
    '"x": [1e1, "\\u1e3"]': False,
}

IDS = {
    "9007199254740993e0": 9007199254740993,
    "0.9223372036854775807E+19": 2**63 - 1,
    "-9223372036854775808e0": -(2**63),
    "-9223372036854775809e0": None,
    "700e-2": 7,
    "701e-2": None,
    "0e99999999999999999999": 0,
    "1e-400": None,
    "1e400": None,
    f"7.{'0' * 40}": 7,
    f"7.{'0' * 40}1": None,
    f"7{'0' * 1_200}e-1200": 7,
    "9" * 1_001: None,
}


def append_json_member(message: bytes, member: str) -> bytes:
    return message[:-1] + f", {member}}}".encode()


def orders(spark, members) -> list[dict]:
    raw_df = messages(
        spark, [append_json_member(payload(), member) for member in members]
    )
    return collect_dicts(
        validate_orders(decode_orders(raw_df)).drop("payload"), "message_id"
    )


def updates(spark, members) -> list[dict]:
    raw_df = messages(spark, [append_json_member(UPDATE, member) for member in members])
    return collect_dicts(decode_stock_updates(raw_df).drop("payload"), "message_id")


def test_unknown_members_of_any_size_are_validated_then_ignored(spark):
    expected_valid = list(UNKNOWN_MEMBERS.values())
    actual = [
        (row["reject_reason"], row["order_id"])
        for row in orders(spark, UNKNOWN_MEMBERS)
    ]
    assert actual == [
        (None, 1) if is_valid else ("malformed_message", None)
        for is_valid in expected_valid
    ]
    assert [
        row["readable"] for row in updates(spark, UNKNOWN_MEMBERS)
    ] == expected_valid


def test_ids_are_parsed_without_precision_loss(spark):
    actual = orders(spark, [f'"order_id": {literal}' for literal in IDS])
    assert [row["order_id"] for row in actual] == list(IDS.values())
    assert {(row["order_id"] is None, row["reject_reason"]) for row in actual} == {
        (True, "bad_id"),
        (False, None),
    }
    actual = updates(spark, [f'"items_list": [{literal}]' for literal in IDS])
    assert [(row["items_list"] or [None])[0] for row in actual] == list(IDS.values())


def test_amounts_of_any_length_parse_to_nearest_double(spark):
    amounts = [f"2.{'6' * 1_500}", "15e-1", "1E2", "1e-400", "-1e400", "1" * 60]
    actual = orders(spark, [f'"cost_tax": {amount}' for amount in amounts])
    assert [row["cost_tax"] for row in actual] == list(map(float, amounts))


def test_malformed_json_is_detected_at_any_nesting_depth(spark):
    rng = random.Random(1)
    members = []
    expected_valid = []
    for depth in [*range(494, 502), *range(995, 1_001)] * 8:
        inner_chars = list('[{"a":[[1e2,"["],{}],"b":{"c":[]}},[]]')
        inner_chars[rng.randrange(len(inner_chars))] = rng.choice(["", *'[]{},:"1'])
        members.append(f'"x": {"[" * depth}{"".join(inner_chars)}{"]" * depth}')
        try:
            expected_valid.append(bool(json.loads(f'[[[[{"".join(inner_chars)}]]]]')))
        except ValueError:
            expected_valid.append(False)
    assert [row["readable"] for row in updates(spark, members)] == expected_valid
    assert len(set(expected_valid)) == 2
