"""Tests for incremental runs: new input is never skipped, and cost scales with its size."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_add

from orderloom.jobs.archive import OrderArchive
from orderloom.jobs.histories import payment_history_deduplicate
from orderloom.jobs.order_job import OrderJob
from orderloom.jobs.replay import reject_replay
from orderloom.jobs.retention import customer_data_retention
from orderloom.orders.archived import routed_payments
from orderloom.streaming.ledger import MessageLedger
from tests.support import (
    add_parquet_file,
    archive_row,
    to_multiset,
    make_dataframe,
    message_rows,
    payload,
    write_tables,
)

MINUTES_PER_WEEK = 7 * 24 * 60


def measure_shuffle_bytes(spark, action: Callable[[], None]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def make_week_of_orders(spark, count: int):
    orders = make_dataframe(spark, "order_archive", [archive_row(0)])
    message_id = col("message_id")
    orders = orders.withColumn(
        "message_id", explode(sequence(message_id, lit(count - 1)))
    )
    publish_time = timestamp_add(
        "minute", message_id % MINUTES_PER_WEEK, "publish_time"
    )
    return orders.withColumn("publish_time", publish_time)


@pytest.mark.parametrize("store", ["ledger", "archive"])
def test_batch_shuffle_size_does_not_grow_with_history(strained, tmp_path, store):
    # New orders, one of them a week late, plus a redelivery that is also a week late.
    batch = [archive_row(-i, MINUTES_PER_WEEK) for i in range(2, 3_000)] + [
        archive_row(-1),
        archive_row(0),
    ]

    def measure_batch_shuffle(history_size: int) -> int:
        store_dir = f"{tmp_path}/{history_size}"
        row_counts = []

        def ingest(df) -> None:
            if store == "archive":
                OrderArchive(store_dir).add_orders(df)
                row_counts[:] = [OrderArchive(store_dir).read(strained).count()]
            else:
                consumers = [lambda new_df: row_counts.append(new_df.count())]
                MessageLedger(store_dir).deliver(df, str(len(row_counts)), consumers)

        ingest(make_week_of_orders(strained, history_size))
        shuffle_bytes = measure_shuffle_bytes(
            strained, lambda: ingest(make_dataframe(strained, "order_archive", batch))
        )
        assert sum(row_counts) == history_size + len(batch) - 1
        return shuffle_bytes

    assert 0 < measure_batch_shuffle(200_000) < 1.1 * measure_batch_shuffle(20_000)


def test_second_replay_recovers_new_rejects_exactly_once(spark, tmp_path):
    first, second = message_rows(
        [payload(order_id=order_id, customer_name="Ann") for order_id in (1, 2)]
    )
    data_dir = write_tables(tmp_path / "data", order_messages=[first])
    target = f"{tmp_path}/job"
    assert reject_replay(spark, data_dir, target).count() == 1
    add_parquet_file(
        tmp_path / "data" / "order_messages.parquet", "order_messages", [second]
    )
    for _ in range(2):
        assert reject_replay(spark, data_dir, target).count() == 2
    history = OrderJob.in_folder(target).histories["USD"].read(spark)
    assert to_multiset(history.select("order_id")) == {(1,): 1, (2,): 1}


@pytest.mark.parametrize(
    "query", [routed_payments, payment_history_deduplicate, customer_data_retention]
)
def test_non_resumable_job_raises_on_existing_output(
    spark, awkward_dir, tmp_path, query
):
    query(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        query(spark, awkward_dir, str(tmp_path))
