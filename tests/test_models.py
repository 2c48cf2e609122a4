"""Model tests: held-out accuracy, data leakage, and edge-case input."""

import math
import re
import time
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import chain, islice, product
from statistics import mean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from orderloom.models import TRAINING_END, recommendations
from orderloom.models.addresses import (
    learn_word_features,
    learned_address_parser,
    parse_addresses,
)
from orderloom.models.anomalies import order_anomaly_scores
from orderloom.models.currency import missing_currency_model
from orderloom.models.demand import daily_demand, forecast_demand, item_demand_forecast
from orderloom.models.recommendations import item_recommendations, recommend
from orderloom.models.segments import customer_segments
from orderloom.models.shipping import shipping_cost_model
from orderloom.operators.stock import decode_valid_updates
from orderloom.plans.lineage import checkpoint, prompt_cleanup
from orderloom.schemas import ADDRESS_FIELDS, ROUTED_CURRENCIES
from orderloom.sources.tables import read_table
from tests.brute_force import basket_of
from tests.support import (
    archive_row,
    to_multiset,
    collect_dicts,
    make_dataframe,
    items,
    shuffle_files,
    read_unique_messages,
    write_tables,
)

# Offset from the default test timestamp that places a row well before TRAINING_END.
EARLY_OFFSET_MINUTES = -200 * 24 * 60


def is_early(order: dict) -> bool:
    return order["publish_time"].date() < TRAINING_END


def currency_label(order: dict) -> str | None:
    currency = order["order_currency"]
    return currency if re.fullmatch("[A-Z]{3}", currency or "") else None


def write_with_modified_later_rows(data_dir: str, output_dir, **overrides) -> str:
    rows = [
        order if is_early(order) else order | overrides
        for order in read_unique_messages(data_dir)
    ]
    return write_tables(output_dir, order_archive=rows)


def test_currency_model_halves_majority_class_errors_without_leakage(
    spark, sample_dir, tmp_path
):
    rows = missing_currency_model(spark, sample_dir).collect()
    labelled = [row for row in rows if row.label]
    errors = sum(row.predicted_currency != row.label for row in labelled)
    assert errors <= sum(row.label != "USD" for row in labelled) / 2

    modified_dir = write_with_modified_later_rows(
        sample_dir, tmp_path, order_currency="XXX"
    )
    rerun_df = missing_currency_model(spark, modified_dir).drop("label")
    assert set(to_multiset(rerun_df)) == {
        (row.message_id, row.predicted_currency) for row in rows
    }


def test_predicts_known_currency_for_every_non_training_order(strained, awkward_dir):
    orders = read_unique_messages(awkward_dir)
    expected = [
        (o["message_id"], currency_label(o))
        for o in orders
        if not (is_early(o) and currency_label(o))
    ]
    rows = missing_currency_model(strained, awkward_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert {row.predicted_currency for row in rows} <= {"USD", "EUR", "GBP", "JPY"}


def test_models_without_training_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_archive=[archive_row(1)])
    assert missing_currency_model(spark, data_dir).collect() == [(1, "USD", None)]
    assert shipping_cost_model(spark, data_dir).collect() == [(1, "USD", 4.0, 0.0)]
    assert customer_segments(spark, data_dir).collect() == [("Ann Lee", 1, 2, 0, 0)]


def test_shipping_model_beats_median_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    charges = defaultdict(list)
    for order in filter(is_early, read_unique_messages(sample_dir)):
        if order["cost_shipping"] is not None:
            charges[order["order_currency"]].append(order["cost_shipping"])
    predictions_df = shipping_cost_model(spark, sample_dir)
    labelled = predictions_df.dropna().collect()
    model_mae = mean(
        abs(row.cost_shipping - row.predicted_shipping) for row in labelled
    )
    baseline_mae = mean(
        abs(row.cost_shipping - median(charges[row.currency])) for row in labelled
    )
    assert model_mae <= 0.6 * baseline_mae

    modified_dir = write_with_modified_later_rows(
        sample_dir, tmp_path, cost_shipping=500.0
    )
    rerun_df = shipping_cost_model(spark, modified_dir)
    assert to_multiset(rerun_df.drop("cost_shipping")) == to_multiset(
        predictions_df.drop("cost_shipping")
    )


def test_shipping_model_extrapolates_to_unseen_basket_sizes(spark, tmp_path):
    charges = [(size, 3.0 + size) for size in (1, 2, 3)] * 5
    charges += [(2, outlier) for outlier in (0.0, -4.0, 500.0, math.inf, math.nan)]
    rows = [
        archive_row(
            message_id,
            EARLY_OFFSET_MINUTES,
            order_items=items(*range(size)),
            cost_shipping=charge,
        )
        for message_id, (size, charge) in enumerate(charges)
    ]
    rows += [
        archive_row(101, order_items=items(*range(50))),
        archive_row(102, order_items=None),
    ]
    data_dir = write_tables(tmp_path, order_archive=rows)
    predictions = collect_dicts(shipping_cost_model(spark, data_dir), "message_id")
    assert [row["predicted_shipping"] for row in predictions] == pytest.approx(
        [53, 5], rel=0.01
    )


def test_shipping_predictions_are_never_negative_or_missing(strained, awkward_dir):
    expected_ids = [
        order["message_id"]
        for order in read_unique_messages(awkward_dir)
        if order["order_currency"] in ROUTED_CURRENCIES
        and (not is_early(order) or order["cost_shipping"] is None)
    ]
    rows = shipping_cost_model(strained, awkward_dir).collect()
    assert sorted(row.message_id for row in rows) == sorted(expected_ids)
    assert all(0 <= row.predicted_shipping < math.inf for row in rows)


def test_segments_are_compact(spark, sample_dir):
    rows = customer_segments(spark, sample_dir).collect()
    points = np.log1p([row[1:4] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_customer_features_deduplicate_messages(strained, awkward_dir):
    orders = read_unique_messages(awkward_dir)
    orders_by_customer = defaultdict(list)
    for order in orders:
        orders_by_customer[order["customer_name"]].append(order)

    def get_latest_date(rows: list[dict]) -> date:
        return max(order["publish_time"] for order in rows).date()

    expected = [
        (
            name,
            len(customer_orders),
            sum(len(order["order_items"] or []) for order in customer_orders),
            (get_latest_date(orders) - get_latest_date(customer_orders)).days,
        )
        for name, customer_orders in orders_by_customer.items()
        if name is not None
    ]
    assert to_multiset(
        customer_segments(strained, awkward_dir).drop("segment")
    ) == Counter(expected)


def check_recommendations(spark, data_dir) -> tuple[dict, dict, dict]:
    """Validate the recommendations and return three dicts keyed by customer.

    The dicts hold the recommended items, the top-10 popularity baseline, and held-out purchases.
    """
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for order in read_unique_messages(data_dir):
        if order["customer_name"] is not None and basket_of(order):
            (train_items if is_early(order) else test_items)[
                order["customer_name"]
            ] |= basket_of(order)
    buyer_counts = Counter(
        item for purchased in train_items.values() for item in purchased
    )
    eligible_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))[
        20:
    ]

    recommended, baseline = defaultdict(list), {}
    for row in collect_dicts(item_recommendations(spark, data_dir), "choice"):
        recommended[row["customer_name"]].append(row["item_id"])
        assert row["choice"] == len(recommended[row["customer_name"]])
    assert set(recommended) <= set(train_items)
    for name, purchased in train_items.items():
        candidates = [item for item in eligible_items if item not in purchased]
        baseline[name] = candidates[:10]
        assert len(recommended[name]) == len(set(recommended[name]) & set(candidates))
        assert len(recommended[name]) == len(baseline[name])
    return recommended, baseline, test_items


def test_recommendations_double_popularity_baseline_hits_without_leakage(
    spark, sample_dir, tmp_path
):
    recommended, baseline, test_items = check_recommendations(spark, sample_dir)

    def count_hits(predictions: dict) -> int:
        return sum(
            len(test_items[name].intersection(item_ids))
            for name, item_ids in predictions.items()
        )

    assert count_hits(recommended) >= 2 * count_hits(baseline) > 0
    modified_dir = write_with_modified_later_rows(
        sample_dir, tmp_path, order_items=items(1, 2)
    )
    assert check_recommendations(spark, modified_dir)[0] == recommended


@pytest.mark.parametrize("customers", [500, 1_500])
def test_recommendations_learn_broad_preference_groups_across_dataset_sizes(
    spark, customers
):
    rng = np.random.default_rng(customers)
    baskets = {
        (customer, order_index): customer % 5 * 300 + rng.choice(300, 12, replace=False)
        for customer, order_index in product(range(customers), range(7))
    }
    orders = [
        archive_row(
            7 * customer + order_index,
            customer_name=str(customer),
            order_items=items(*basket),
        )
        for (customer, order_index), basket in baskets.items()
        if order_index < 6
    ]
    purchases = defaultdict(set)
    for order in orders:
        purchases[int(order["customer_name"])] |= basket_of(order)
    popular_items = [
        item for item, _ in Counter(chain(*purchases.values())).most_common()[20:]
    ]
    baseline_hits = sum(
        item in baskets[customer, 6]
        for customer, purchased in purchases.items()
        for item in islice(
            (item for item in popular_items if item not in purchased), 10
        )
    )
    recommended = recommend(make_dataframe(spark, "order_archive", orders)).collect()
    assert (
        sum(item in baskets[int(name), 6] for name, _, item in recommended)
        >= 3 * baseline_hits
        > 0
    )


def test_name_hash_collisions_do_not_merge_customer_preferences(spark):
    names_df = spark.range(1000, 400_000).selectExpr("concat('Customer ', id) AS name")
    by_hash_df = names_df.groupBy(F.hash("name")).agg(
        sort_array(collect_list("name")).alias("names")
    )
    colliding_names = by_hash_df.where("size(names) = 2").agg(F.min("names")).first()[0]
    rng = np.random.default_rng(0)
    orders = [
        archive_row(i, customer_name=name, order_items=items(*basket))
        for i, name in enumerate([*colliding_names, *map(str, range(400))])
        for basket in [i % 2 * 200 + rng.choice(200, 60, replace=False)]
    ]
    recommended = recommend(make_dataframe(spark, "order_archive", orders)).collect()
    groups = [
        {item // 200 for name, _, item in recommended if name == customer}
        for customer in colliding_names
    ]
    assert groups == [{0}, {1}]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"ITEMS_PER_SHELF": 9, "VISITS_PER_BLOCK": 16},
        {"ITEMS_PER_SHELF": 150, "ITEMS_PER_PRODUCT": 13},
    ],
)
def test_recommendations_match_brute_force_top_k(strained, monkeypatch, sizes):
    rng = np.random.default_rng(3)
    # Multiples of 1/8 avoid rounding errors. Norms vary widely, and some vectors are equal or zero.
    user_factors = rng.integers(-8, 9, (40, recommendations.FACTORS)) / 8
    item_factors = rng.integers(-8, 9, (400, recommendations.FACTORS)) / 8
    item_factors *= 2.0 ** rng.integers(0, 5, (400, 1))
    user_factors[1], item_factors[100:130], item_factors[200:205] = (
        0,
        8 * user_factors[2],
        0,
    )
    purchases = [
        range(400),
        *(rng.choice(400, 5, replace=False) for _ in range(38)),
        range(397),
    ]
    orders = [
        archive_row(customer, customer_name=str(customer), order_items=items(*basket))
        for customer, basket in enumerate(purchases)
    ]

    def stub_factors(purchases_df, ranks_df):
        user_rows = [
            (str(customer), vector)
            for customer, vector in enumerate(user_factors.tolist())
        ]
        customers_df = strained.createDataFrame(
            user_rows, "customer_name STRING, taste ARRAY<FLOAT>"
        )
        item_rows = list(enumerate(item_factors.tolist()))
        items_df = strained.createDataFrame(
            item_rows, "item BIGINT, traits ARRAY<FLOAT>"
        )
        counts_df = purchases_df.groupBy("customer_name").agg(
            F.count("*").alias("purchases")
        )
        return counts_df.join(customers_df, "customer_name"), ranks_df.join(
            items_df, "item"
        )

    monkeypatch.setattr(recommendations, "_factors", stub_factors)
    for name, size in sizes.items():
        monkeypatch.setattr(recommendations, name, size)

    buyer_counts = Counter(chain(*purchases))
    eligible_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))[
        20:
    ]
    expected = Counter()
    for customer, scores in enumerate(user_factors @ item_factors.T):
        candidates = [
            item for item in eligible_items if item not in purchases[customer]
        ]
        top_items = sorted(candidates, key=scores.__getitem__, reverse=True)[:10]
        expected.update(
            (str(customer), rank, item) for rank, item in enumerate(top_items, 1)
        )
    assert (
        to_multiset(recommend(make_dataframe(strained, "order_archive", orders)))
        == expected
    )


def test_user_factors_are_not_shuffled_once_per_item_block(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # All item vectors have the same norm, so every customer is scored against all 48 item blocks.
    user_factors = rng.normal(size=(2_000, recommendations.FACTORS)).astype(np.float32)
    item_factors = rng.choice([-1.0, 1.0], (500, recommendations.FACTORS))
    orders = [
        archive_row(
            customer,
            customer_name=str(customer),
            order_items=items(customer % len(item_factors)),
        )
        for customer in range(len(user_factors))
    ]

    def stub_factors(purchases_df, ranks_df):
        user_rows = [
            (str(customer), vector)
            for customer, vector in enumerate(user_factors.tolist())
        ]
        customers_df = spark.createDataFrame(
            user_rows, "customer_name STRING, taste ARRAY<FLOAT>"
        )
        item_rows = list(enumerate(item_factors.tolist()))
        items_df = spark.createDataFrame(item_rows, "item BIGINT, traits ARRAY<FLOAT>")
        return customers_df, ranks_df.join(items_df, "item")

    monkeypatch.setattr(recommendations, "_factors", stub_factors)
    monkeypatch.setattr(recommendations, "ITEMS_PER_SHELF", 10)
    with shuffle_files(spark) as file_sizes:
        assert recommend(
            make_dataframe(spark, "order_archive", orders)
        ).count() == 10 * len(user_factors)
    assert 0 < sum(file_sizes.values()) < 15 * user_factors.nbytes


def test_training_releases_shuffle_files_from_earlier_iterations(spark):
    columns = ["string(id % 1000) AS customer_name", "id % 997 AS item"]
    purchases_df = checkpoint(spark.range(3_000).selectExpr(*columns))
    with shuffle_files(spark) as file_sizes:
        customers_df, _ = recommendations._factors(
            purchases_df, recommendations._rank_by_popularity(purchases_df)
        )

    def get_remaining_fraction() -> float:
        return sum(size for file, size in file_sizes.items() if file.exists()) / sum(
            file_sizes.values()
        )

    deadline = time.monotonic() + 30
    with prompt_cleanup(spark):
        while get_remaining_fraction() > 0.25 and time.monotonic() < deadline:
            time.sleep(0.2)
    assert get_remaining_fraction() <= 0.25
    assert customers_df.count() == 1_000


def test_recommendations_handle_edge_case_rows(strained, awkward_dir):
    assert check_recommendations(strained, awkward_dir)[0]


def test_recommends_remaining_items_when_most_are_already_purchased(spark, tmp_path):
    purchases = {"all": range(60), "most": [*range(25), *range(26, 59)], "one": [0]}
    rows = [
        archive_row(
            100 * i + item,
            EARLY_OFFSET_MINUTES,
            customer_name=name,
            order_items=items(item),
        )
        for i, (name, item_ids) in enumerate(purchases.items())
        for item in item_ids
    ]
    data_dir = write_tables(tmp_path, order_archive=rows)
    recommended, baseline, _ = check_recommendations(spark, data_dir)
    expected = {"all": [], "most": [25, 59], "one": [*range(20, 25), *range(26, 31)]}
    assert recommended == baseline == expected


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    start = date(2024, 3, 18)
    demand_df = daily_demand(
        decode_valid_updates(read_table(spark, sample_dir, "stock_messages"))
    )
    units = Counter({(item, day): count for item, day, count in demand_df.collect()})
    rows = item_demand_forecast(spark, sample_dir).collect()

    train_items = {item for item, day in units if day < start}
    days = [start + timedelta(offset) for offset in range(14)]
    assert Counter(row[:2] for row in rows) == Counter(product(train_items, days))
    assert all(
        row.actual_units == units[row[:2]] and row.forecast_units >= 0 for row in rows
    )
    last_week = {day: start + timedelta((day - start).days % 7 - 7) for day in days}
    baseline_sse = sum(
        (actual - units[item, last_week[day]]) ** 2 for item, day, actual, _ in rows
    )
    assert (
        sum((row.actual_units - row.forecast_units) ** 2 for row in rows)
        <= 0.9 * baseline_sse
    )


@pytest.mark.parametrize(
    "week, history_days", [([2, 2, 0, 2, 2, 8, 4], 30), ([6] * 7, 3)]
)
def test_forecast_repeats_stable_weekly_pattern(spark, week, history_days):
    start = date(2024, 3, 18)
    demand = [
        {
            "item_id": item,
            "day": start + timedelta(offset),
            "units": item * week[offset % 7],
        }
        for item in (1, 3)
        for offset in range(-history_days, 0)
        if week[offset % 7]
    ]
    demand += [{"item_id": item, "day": start, "units": 1_000} for item in (1, 9)]
    forecast_df = forecast_demand(
        spark.createDataFrame(pa.Table.from_pylist(demand)), start, 14
    )
    predicted = [
        row["forecast_units"]
        for row in collect_dicts(forecast_df, "item_id", "forecast_day")
    ]
    assert predicted == pytest.approx(
        [item * units for item in (1, 3) for units in week * 2]
    )


def test_parses_held_out_addresses_without_commas_or_trailing_fields(spark, sample_dir):
    def make_addresses_df(addresses):
        return spark.createDataFrame(pa.table({"order_address": list(addresses)}))

    addresses = sorted(
        {order["order_address"] for order in read_unique_messages(sample_dir)} - {None}
    )
    pattern = (
        r"(\d+) (\S[^,\n]*\S), (\S[^,\n]*\S), ([A-Z]{2}) ([-\dA-Z]+(?: \d[A-Z]+)?)"
    )
    held_out = [
        match.groups()
        for address in addresses[::4]
        if (match := re.fullmatch(pattern, address))
    ]
    model = checkpoint(
        learn_word_features(make_addresses_df(set(addresses) - set(addresses[::4])))
    )
    for num_fields, min_accuracy in [(5, 0.95), (4, 0.9), (3, 0.9)]:
        expected = {
            " ".join(fields[:num_fields]): fields[:num_fields]
            + (None,) * (5 - num_fields)
            for fields in held_out
        }
        rows = parse_addresses(make_addresses_df(expected), model).collect()
        assert len(rows) == len(expected) > 100
        assert (
            mean(row[1:] == expected[row.order_address] for row in rows) >= min_accuracy
        )


def test_learned_parser_corrects_rule_based_parsing(strained, tmp_path):
    well_formed = [
        f"{number} {street} St{unit}, {city}"
        for number, street in enumerate(["Elm", "Oak", "Ash", "High", "Mill"], 1)
        for unit in ("", " Apt 9")
        for city in ("Reno, NV 89501", "Port Rye, NY 10580")
    ]
    cases = {
        "77 Fir St\nPort Rye, NY 10580": ("77", "Fir St", "Port Rye", "NY", "10580"),
        "77 Fir St Carson NV 89701": ("77", "Fir St", "Carson", "NV", "89701"),
        "77 Fir St, Apt 2, Reno, NV 89501": (
            "77",
            "Fir St Apt 2",
            "Reno",
            "NV",
            "89501",
        ),
        "77 Fir St, Reno,  NV 89501": ("77", "Fir St", "Reno", "NV", "89501"),
        "Port Rye, NY 10580": (None, None, "Port Rye", "NY", "10580"),
    }
    addresses = [*well_formed, *cases, "", None]
    rows = [
        archive_row(i, order_address=address) for i, address in enumerate(addresses * 2)
    ]
    parsed = learned_address_parser(
        strained, write_tables(tmp_path, order_archive=rows)
    ).collect()
    assert sorted(row.order_address for row in parsed) == sorted(addresses[:-1])
    corrected = {
        row.order_address: tuple(row[name] for name in ADDRESS_FIELDS)
        for row in parsed
        if row.corrected
    }
    assert corrected == cases


def test_injected_anomalies_score_in_top_decile(spark, sample_dir, tmp_path):
    orders = read_unique_messages(sample_dir)
    anomalies = {
        "basket": archive_row(1, 0, order_items=items(*[7] * 900)),
        "total": archive_row(2, 100, order_items=items(7, price=90_000.0)),
        "address": archive_row(3, 200, order_address="x" * 9_000),
        "ip": archive_row(4, 400, customer_ip="198.51.100.1"),
    }
    burst = [archive_row(10 + n, 399, customer_ip="198.51.100.1") for n in range(63)]
    data_dir = write_tables(
        tmp_path, order_archive=[*orders, *anomalies.values(), *burst]
    )
    rows = collect_dicts(order_anomaly_scores(spark, data_dir), "anomaly_score")
    assert len(rows) == len(orders) + len(anomalies) + len(burst)
    top_decile = {
        row["message_id"]: row["main_aspect"] for row in rows[-len(rows) // 10 :]
    }
    assert [
        top_decile.get(order["message_id"]) for order in anomalies.values()
    ] == list(anomalies)


def test_every_message_gets_one_finite_anomaly_score(strained, awkward_dir):
    rows = order_anomaly_scores(strained, awkward_dir).collect()
    expected_ids = [order["message_id"] for order in read_unique_messages(awkward_dir)]
    assert sorted(row.message_id for row in rows) == sorted(expected_ids)
    assert all(0 <= row.anomaly_score < math.inf for row in rows)
