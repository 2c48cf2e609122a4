"""Tests for the query plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id, xxhash64

from orderloom.jobs.order_job import OrderJob
from orderloom.operators.decoding import decode_orders
from orderloom.orders.archived import order_totals
from orderloom.orders.raw import payment_history
from orderloom.plans.lineage import new_scratch_dir, get_checkpoint_dir
from orderloom.plans.parallelism import MIN_TASK_BYTES, repartition_if_needed
from orderloom.plans.skew import HotKeys
from orderloom.reports.customers import top_customers_by_currency
from orderloom.reports.items import (
    item_price_audit,
    item_price_history,
    top_items_by_month,
)
from orderloom.reports.revenue import daily_revenue_trend, omitted_charges_report
from orderloom.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_order_job_decodes_once_without_shuffle_or_python_udfs(
    spark, sample_dir, plan_of
):
    messages = read_table(spark, sample_dir, "order_messages")
    prepared_df = OrderJob.in_folder("unused").prepare(decode_orders(messages))
    for plan in map(plan_of, (prepared_df, payment_history(messages, "USD"))):
        assert plan.count("from_json(") == plan.count("parseJson") == 1
        assert not re.search("Exchange|Python|Arrow", plan)


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert repartition_if_needed(df) is df


def test_repartitions_single_file_but_not_multi_file_input(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    hashes_df = spark.range(cores * MIN_TASK_BYTES // 4).select(xxhash64("id"))
    hashes_df.coalesce(1).write.parquet(f"{tmp_path}/one")
    hashes_df.repartition(cores).write.parquet(f"{tmp_path}/many")
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("one", "many")
    )
    assert (
        repartition_if_needed(single_file_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        >= cores / 2
    )
    assert repartition_if_needed(multi_file_df) is multi_file_df


@pytest.mark.parametrize(
    "report",
    [
        order_totals,
        daily_revenue_trend,
        top_items_by_month,
        item_price_history,
        item_price_audit,
    ],
)
def test_scans_prune_name_and_address_columns(spark, sample_dir, plan_of, report):
    read_schemas = re.findall(
        "ReadSchema: (.*order_items.*)", plan_of(report(spark, sample_dir))
    )
    assert read_schemas and not re.search("name|address", " ".join(read_schemas))


def test_currency_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(omitted_charges_report(spark, sample_dir))
    assert "PushedFilters: [In(order_currency, [EUR,GBP,USD])]" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        top_customers_by_currency(spark, sample_dir)
    )


def test_hot_key_join_does_not_broadcast_exploded_facts(spark, plan_of):
    facts = spark.range(1_000).select(explode(sequence("id", lit(2_000))).alias("item"))
    catalogue = spark.range(10**9).toDF("item")
    assert "Broadcast" in plan_of(facts.join(catalogue, "item"))
    assert "Broadcast" not in plan_of(
        HotKeys.of(facts, "item").join(facts, catalogue, "item")
    )


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "test").startswith(get_checkpoint_dir(spark) + "/")
    assert new_scratch_dir(spark, "test") != new_scratch_dir(spark, "test")


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
