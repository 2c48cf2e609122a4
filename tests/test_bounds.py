"""Boundary condition tests for the report rules, with hand-computed expected results."""

from datetime import date, timedelta

from orderloom.reports.customers import customer_value_summary
from orderloom.reports.fraud import double_submitted_orders, ip_order_velocity
from orderloom.reports.items import stock_out_times
from orderloom.reports.revenue import monthly_revenue_in_usd
from orderloom.streaming.order_monitors import stream_late_orders
from orderloom.streaming.sessions import stream_ip_sessions
from tests.support import START, archive_row, items, message_rows, payload, write_tables

MICROSECOND = timedelta(microseconds=1)
MINUTES_PER_DAY = 24 * 60


def collect_query_rows(query, spark, data_dir, *columns, **tables) -> list[tuple]:
    result = query(spark, write_tables(data_dir, **tables))
    return sorted(map(tuple, result.select(*columns).collect()))


def make_boundary_orders(minutes: int) -> list[dict]:
    """Build three orders with gaps of exactly ``minutes``, then ``minutes`` plus a microsecond."""
    orders = [archive_row(i, i * minutes, order_id=i) for i in range(3)]
    orders[2]["publish_time"] += MICROSECOND
    return orders


def test_gap_of_exactly_ten_minutes_counts_as_double_submission(spark, tmp_path):
    columns = ("message_id", "previous_order_id", "gap_seconds")
    orders = make_boundary_orders(10)
    actual = collect_query_rows(
        double_submitted_orders, spark, tmp_path, *columns, order_archive=orders
    )
    assert actual == [(1, 0, 600)]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark, tmp_path):
    columns = ("first_time", "messages")
    orders = make_boundary_orders(30)
    actual = collect_query_rows(
        stream_ip_sessions, spark, tmp_path, *columns, order_archive=orders
    )
    assert [message_count for _, message_count in actual] == [2, 1]


def test_velocity_window_includes_order_exactly_one_hour_old(spark, tmp_path):
    columns = ("message_id", "recent_messages", "recent_names")
    orders = make_boundary_orders(60)
    orders.append(archive_row(3, 60, customer_name="Bo Ek"))
    actual = collect_query_rows(
        ip_order_velocity, spark, tmp_path, *columns, order_archive=orders
    )
    assert actual == [(0, 1, 1), (1, 3, 2), (2, 1, 1), (3, 3, 2)]


def test_lag_class_lower_bounds_are_inclusive(spark, tmp_path):
    messages = message_rows(
        [payload()] * 8 + [payload(customer_time="2024-02-30 00:00:00")]
    )
    bounds = [timedelta(seconds=seconds) for seconds in (0, 60, 3600, 86400)]
    lags = [lag for bound in bounds for lag in (bound - MICROSECOND, bound)]
    for message, lag in zip(messages, lags):
        message["publish_time"] = START + lag
    columns = "lag_class", "messages", "max_lag_seconds"
    assert collect_query_rows(
        stream_late_orders, spark, tmp_path, *columns, order_messages=messages
    ) == [
        ("ahead", 1, -1),
        ("days", 1, 86400),
        ("hours", 2, 86399),
        ("minutes", 2, 3599),
        ("prompt", 2, 59),
        ("unknown", 1, None),
    ]


def test_selling_the_last_unit_is_not_overselling(spark, tmp_path):
    stock_levels = {1: 2, 2: 2, 3: -5}
    updates = [b'{"items_list": [1, 2, 2]}', b'{"items_list": [1, 2, 3]}']
    tables = {
        "stock_levels": [
            {"item_id": item_id, "on_hand": units}
            for item_id, units in stock_levels.items()
        ],
        "stock_messages": message_rows(updates),
    }
    columns = "item_id", "opening_units", "message_id", "units_owed"
    actual = collect_query_rows(stock_out_times, spark, tmp_path, *columns, **tables)
    assert actual == [(2, 2, 1, 1), (3, 0, 1, 1)]


def test_exchange_rate_applies_from_start_of_rate_date(spark, tmp_path):
    eur_fields = {"order_currency": "EUR", "order_items": items(1)}
    minute_offsets = [
        MINUTES_PER_DAY - 1,
        MINUTES_PER_DAY,
        3 * MINUTES_PER_DAY - 1,
        3 * MINUTES_PER_DAY,
    ]
    tables = {
        "order_archive": [
            archive_row(i, offset, **eur_fields)
            for i, offset in enumerate(minute_offsets)
        ],
        "currency_rates": [
            {"rate_date": date(2024, 4, day), "currency": "EUR", "usd_rate": rate}
            for day, rate in [(2, 2.0), (4, 30.0)]
        ],
    }
    columns = "messages", "unconverted", "local_cents", "usd_cents"
    actual = collect_query_rows(
        monthly_revenue_in_usd, spark, tmp_path, *columns, **tables
    )
    assert actual == [(4, 1, 400, 200 + 200 + 3000)]


def test_customers_tied_on_spend_share_their_lowest_quintile(spark, tmp_path):
    orders = [
        archive_row(i, customer_name=f"Ann {i}", order_items=items(1, price=price))
        for i, price in enumerate([1, 2, 2, 2, 2, 3, 4, 5, 5, 6])
    ]
    columns = "customer_name", "spend_quintile"
    actual = collect_query_rows(
        customer_value_summary, spark, tmp_path, *columns, order_archive=orders
    )
    assert [quintile for _, quintile in actual] == [1, 1, 1, 1, 1, 3, 4, 4, 4, 5]
