"""Reports with no SQL equivalent, tested against brute-force results or their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from orderloom.jobs.stock_levels import stock_feed_readback
from orderloom.reports.audit import approx_payment_quantiles, payment_audit_sample
from orderloom.reports.baskets import frequent_item_sets, item_copurchase_rank
from orderloom.reports.customers import approx_active_ips
from orderloom.reports.identities import customer_name_variants, linked_customer_groups
from orderloom.schemas import ROUTED_CURRENCIES
from orderloom.statements import load_statement
from orderloom.streaming.stock_monitors import approx_heavy_items
from tests import brute_force
from tests.support import (
    archive_row,
    to_multiset,
    collect_dicts,
    items,
    message_rows,
    run_sql,
    read_unique_messages,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")


def group_names_by(orders: list[dict], column: str) -> list[set[str]]:
    names_by_key = defaultdict(set)
    for order in orders:
        if order["customer_name"] and order[column]:
            names_by_key[order[column]].add(order["customer_name"])
    return list(names_by_key.values())


def read_history_column(data_dir: str, currency: str, column: str) -> list:
    values = (
        row[column]
        for row in read_stored_rows(data_dir, f"{currency.lower()}_payments")
    )
    return sorted(value for value in values if value is not None)


def assert_pagerank_matches_reference(spark, data_dir):
    expected = brute_force.pagerank(
        list(map(brute_force.basket_of, read_unique_messages(data_dir)))
    )
    rows = item_copurchase_rank(spark, data_dir).collect()
    assert sorted(row.item_id for row in rows) == sorted(expected)
    for item_id, neighbours, score in rows:
        assert (neighbours, score) == pytest.approx(expected[item_id], rel=1e-10)


def assert_heavy_items_within_bounds(spark, data_dir):
    items_sql = f"SELECT unnest(items::JSON::BIGINT[]) FROM ({load_statement(stock_feed_readback)})"
    units = Counter(run_sql(data_dir, items_sql).column(0).drop_null().to_pylist())
    total = units.total()
    rows = approx_heavy_items(spark, data_dir).collect()
    assert rows and len({row.item_id for row in rows}) == len(rows)
    assert {item for item in units if units[item] >= total / 200} <= {
        row.item_id for row in rows
    }
    for item_id, estimate, total_units in rows:
        assert total_units == total
        assert units[item_id] >= total / 250
        assert abs(estimate - units[item_id]) <= total / 1000


def test_name_variants_match_reference(spark, data_dir):
    name_groups = group_names_by(read_unique_messages(data_dir), "order_address")
    pair_counts = Counter(
        pair for names in name_groups for pair in combinations(sorted(names), 2)
    )
    expected = [
        (a, b, distance, address_count)
        for (a, b), address_count in pair_counts.items()
        if (distance := brute_force.edit_distance(a, b)) <= 2
    ]
    assert expected and to_multiset(customer_name_variants(spark, data_dir)) == Counter(
        expected
    )


def test_linked_groups_match_reference(spark, data_dir):
    orders = read_unique_messages(data_dir)
    columns = ("customer_name", "customer_ip", "order_address")
    links = [
        names
        for column in columns
        for names in group_names_by(orders, column)
        if len(names) <= 20
    ]
    groups = brute_force.connected_groups(links)
    expected = [(name, min(group), len(group)) for group in groups for name in group]
    assert to_multiset(linked_customer_groups(spark, data_dir)) == Counter(expected)


def test_identifier_links_customers_only_if_shared_by_at_most_twenty(spark, tmp_path):
    rows = [
        archive_row(
            100 * size + n,
            customer_name=f"{size} {n}",
            customer_ip=str(size),
            order_address="",
        )
        for size in (20, 21)
        for n in range(size)
    ]
    rows.append(
        archive_row(0, customer_name="Ann Lee", customer_ip=None, order_address="20")
    )
    groups = linked_customer_groups(spark, write_tables(tmp_path, order_archive=rows))
    assert to_multiset(groups.select("group_size")) == {(20,): 20, (1,): 22}


def test_copurchase_rank_matches_reference(spark, data_dir):
    assert_pagerank_matches_reference(spark, data_dir)


def test_copurchase_rank_handles_isolated_items(spark, tmp_path):
    baskets = [(1, 2, 2), (1, 2, 3), (3,), (4,), (5, 5, None), ()]
    rows = [
        archive_row(index, order_items=items(*ids)) for index, ids in enumerate(baskets)
    ]
    assert_pagerank_matches_reference(
        spark, write_tables(tmp_path, order_archive=rows * 2)
    )


def test_frequent_item_sets_match_reference(spark, data_dir):
    baskets = list(
        filter(None, map(brute_force.basket_of, read_unique_messages(data_dir)))
    )
    expected = [
        (",".join(map(str, ids)), len(ids), count)
        for ids, count in brute_force.frequent_itemsets(baskets, 10).items()
    ]
    assert expected and to_multiset(frequent_item_sets(spark, data_dir)) == Counter(
        expected
    )


def test_active_ip_estimates_are_within_five_percent(spark, data_dir):
    ips = defaultdict(set)
    for order in read_unique_messages(data_dir):
        if order["order_currency"] in ROUTED_CURRENCIES and order["customer_ip"]:
            ips[order["order_currency"], order["publish_time"].date()].add(
                order["customer_ip"]
            )
    rows = approx_active_ips(spark, data_dir).collect()
    assert sorted((row.currency, row.publish_day) for row in rows) == sorted(ips)
    for currency, day, daily_estimate, trailing_estimate in rows:
        window_ips = set().union(
            *(ips.get((currency, day - timedelta(lag)), ()) for lag in range(30))
        )
        assert daily_estimate == pytest.approx(len(ips[currency, day]), rel=0.05, abs=2)
        assert trailing_estimate == pytest.approx(len(window_ips), rel=0.05, abs=2)


def test_payment_quantiles_are_within_rank_error_bound(spark, data_dir):
    rows = collect_dicts(approx_payment_quantiles(spark, data_dir), "currency", "pct")
    assert [row["pct"] for row in rows] == [1, 25, 50, 75, 90, 95, 99] * 3
    for currency, pct, count, estimate in map(dict.values, rows):
        totals = read_history_column(data_dir, currency, "cost_total")
        ranks = range(
            bisect_left(totals, estimate) + 1, bisect_right(totals, estimate) + 1
        )
        assert count == len(totals)
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= count / 1000 + 1


def test_heavy_items_are_within_error_bounds(spark, data_dir):
    assert_heavy_items_within_bounds(spark, data_dir)


def test_heavy_items_when_cardinality_exceeds_sketch_capacity(strained, tmp_path):
    # Of 120,000 units, item -1 accounts for exactly 1/200 and item -2 for just under 1/250.
    ids = [-1] * 600 + [-2] * 479 + [-3] * 20_000 + list(range(98_921))
    updates = [f'{{"items_list": {ids[start::600]}}}'.encode() for start in range(600)]
    data_dir = write_tables(tmp_path, files=3, stock_messages=message_rows(updates))
    assert_heavy_items_within_bounds(strained, data_dir)


def test_audit_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, data_dir, tmp_path
):
    sample = payment_audit_sample(spark, data_dir).collect()
    for currency in ROUTED_CURRENCIES:
        row_counts = Counter(read_history_column(data_dir, currency, "order_id"))
        sampled = [row for row in sample if row.currency == currency]
        assert (
            len({row.order_id for row in sampled})
            == len(sampled)
            == math.ceil(len(row_counts) / 100)
        )
        assert all(
            row[2:] == (len(row_counts), row_counts[row.order_id]) for row in sampled
        )
        below_median = sum(
            row.order_id < sorted(row_counts)[len(row_counts) // 2] for row in sampled
        )
        assert abs(below_median - len(sampled) / 2) <= 2.5 * math.sqrt(len(sampled))

    table_names = [f"{currency.lower()}_payments" for currency in ROUTED_CURRENCIES]
    reordered = {
        name: read_stored_rows(data_dir, name)[::-1] * 2 for name in table_names
    }
    resampled = payment_audit_sample(
        spark, write_tables(tmp_path, files=2, **reordered)
    ).collect()
    assert {row[:2] for row in resampled} == {row[:2] for row in sample}
