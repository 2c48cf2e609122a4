"""Tests for the data that maintenance jobs persist, beyond the rows their queries return."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from orderloom.jobs.archive import OrderArchive
from orderloom.jobs.current_payments import CurrentPayments
from orderloom.jobs.histories import (
    backfill,
    history_tables,
    payment_history_deduplicate,
)
from orderloom.jobs.order_job import OrderJob
from orderloom.jobs.readback import read_all_outputs, read_payment_histories
from orderloom.jobs.replay import replay_rejects
from orderloom.jobs.stock_levels import StockLevels
from orderloom.orders.archived import enriched_orders, routed_payments
from orderloom.orders.raw import reject_reasons
from orderloom.schemas import HISTORY_NAMES, PAYMENT_SCHEMA
from orderloom.sources.messages import read_messages
from orderloom.streaming.ledger import MessageLedger
from orderloom.streaming.order_monitors import HOURLY_REVENUE
from tests.support import (
    add_parquet_file,
    archive_row,
    to_multiset,
    make_dataframe,
    message_rows,
    messages,
    payload,
    read_stored_rows,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


def sorted_rows(df, *columns) -> list[tuple]:
    return sorted(to_multiset(df.select(*columns)).elements(), key=str)


def test_backfill_inserts_latest_payable_version_idempotently(spark, tmp_path):
    histories = history_tables(str(tmp_path))
    existing_payment = {"order_id": 2, "order_address": []}
    add_parquet_file(
        tmp_path / HISTORY_NAMES["GBP"], "gbp_payments", [existing_payment]
    )
    rows = [
        archive_row(1, 0, order_id=1),
        archive_row(2, 1, order_id=1, order_currency="EUR"),
        archive_row(3, 2, order_id=1, customer_name="Ann"),
        archive_row(4, 3, order_id=2),
        archive_row(5, 4, order_id=None),
    ]
    backfill(make_dataframe(spark, "order_archive", rows), histories)
    files_before_rerun = set(tmp_path.rglob("*"))
    backfill(make_dataframe(spark, "order_archive", rows), histories)

    assert set(tmp_path.rglob("*")) == files_before_rerun
    payments_df = read_payment_histories(spark, histories)
    assert sorted_rows(payments_df, "currency", "order_id") == [("EUR", 1), ("GBP", 2)]


def test_deduplication_persists_returned_rows(spark, awkward_dir, tmp_path):
    deduplicated_df = payment_history_deduplicate(spark, awkward_dir, str(tmp_path))
    assert to_multiset(
        read_payment_histories(spark, history_tables(str(tmp_path)))
    ) == to_multiset(deduplicated_df.drop("copies"))


def test_routing_writes_every_history_table_even_if_empty(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", order_archive=[archive_row(1)])
    routed_payments(spark, data_dir, f"{tmp_path}/routed")
    for currency, table_name in HISTORY_NAMES.items():
        history_df = spark.read.parquet(
            f"{tmp_path}/routed/{table_name}", recursiveFileLookup=True
        )
        assert history_df.schema == StructType.fromDDL(PAYMENT_SCHEMA)
        assert history_df.count() == (currency == "USD")


def test_enrichment_persists_rejected_rows_with_reason(spark, awkward_dir, tmp_path):
    enriched_df = enriched_orders(spark, awkward_dir, f"{tmp_path}/aside")
    rejected_df = spark.read.parquet(f"{tmp_path}/aside")
    assert enriched_df.count() + rejected_df.count() == len(
        read_stored_rows(awkward_dir, "order_archive")
    )
    assert set(to_multiset(rejected_df.select("reject_reason"))) == {
        ("bad_name",),
        ("bad_address",),
    }


def test_validation_persists_raw_payloads_of_rejected_and_accepted_messages(
    spark, awkward_dir, tmp_path
):
    validation_results = reject_reasons(
        spark, awkward_dir, f"{tmp_path}/screened"
    ).collect()
    payloads_by_id = {
        row["message_id"]: row["payload"]
        for row in read_stored_rows(awkward_dir, "order_messages")
    }
    for verdict, has_reason in [("rejected", True), ("accepted", False)]:
        expected = [
            (message_id, reason, payloads_by_id[message_id])
            for message_id, reason in validation_results
            if bool(reason) == has_reason
        ]
        partition_df = spark.read.parquet(f"{tmp_path}/screened/verdict={verdict}")
        actual = sorted_rows(partition_df, "message_id", "reject_reason", "payload")
        assert actual == sorted(expected, key=str)


def test_replay_writes_recovered_orders_and_quarantines_unrecoverable_payloads(
    spark, tmp_path
):
    unrecoverable_payloads = [
        payload(["order_items"], customer_name="Ann"),
        b"not json",
    ]
    original_job, replay_job = (
        OrderJob.in_folder(f"{tmp_path}/{name}") for name in ("first", "second")
    )
    original_job.run(
        messages(
            spark, [payload(order_id=5, customer_name="Ann"), *unrecoverable_payloads]
        )
    )
    replay_rejects(original_job.quarantine.read(spark), replay_job, "replay")

    recovered_df = read_all_outputs(spark, replay_job).where("target != 'rejects'")
    assert sorted_rows(recovered_df, "target", "order_id") == [("USD", 5), ("stock", 5)]
    assert sorted_rows(
        replay_job.quarantine.read(spark), "reject_reason", "payload"
    ) == [
        ("malformed_message", unrecoverable_payloads[1]),
        ("missing_items", unrecoverable_payloads[0]),
    ]


def test_archive_deduplicates_messages_and_preserves_other_partitions(spark, tmp_path):
    archive = OrderArchive(str(tmp_path))
    archive.add_orders(
        make_dataframe(spark, "order_archive", [archive_row(0, -MINUTES_PER_DAY)] * 2)
    )
    old_partition_files = set(tmp_path.glob("orders/*/publish_day=2024-03-31/*"))

    new_messages_df = make_dataframe(
        spark, "order_messages", 2 * message_rows([payload(), payload(), b"not json"])
    )
    archive.add_messages(new_messages_df)
    files_before_rerun = set(tmp_path.rglob("*"))
    archive.add_messages(new_messages_df)

    assert set(tmp_path.rglob("*")) == files_before_rerun
    assert (
        old_partition_files
        and set(tmp_path.glob("orders/*/publish_day=2024-03-31/*"))
        == old_partition_files
    )
    expected_items = ((7, "bolt", 10.25), (3, "ring", 5.5))
    assert sorted_rows(archive.read(spark), "message_id", "order_items") == [
        (0, expected_items),
        (1, expected_items),
    ]
    assert sorted_rows(archive.quarantine.read(spark), "payload") == [(b"not json",)]


def test_current_payments_keeps_amendment_when_original_arrives_late(spark, tmp_path):
    current_payments = CurrentPayments(str(tmp_path))
    original, amended, malformed = message_rows(
        [payload(), payload(order_currency="EUR"), b"not json"]
    )
    for batch_id, rows in [
        ("a", [amended, malformed]),
        ("b", [original]),
        ("b", [original]),
    ]:
        current_payments.write(make_dataframe(spark, "order_messages", rows), batch_id)
    assert sorted_rows(current_payments.table.read(spark), "currency", "status") == [
        ("EUR", "inserted")
    ]
    assert sorted_rows(current_payments.quarantine.read(spark), "payload") == [
        (b"not json",)
    ]


def test_stock_is_not_decremented_twice_on_replay_or_redelivery(spark, tmp_path):
    stock_levels = StockLevels(str(tmp_path))
    stock_levels.open_with(
        make_dataframe(spark, "stock_levels", [{"item_id": 7, "on_hand": 10}])
    )
    one_unit, two_units, malformed = message_rows(
        [b'{"items_list": [7]}', b'{"items_list": [7, 7]}', b"not json"]
    )
    for batch_id, rows in [
        ("a", [one_unit, malformed]),
        ("a", [one_unit, malformed]),
        ("b", [one_unit, two_units, malformed]),
    ]:
        stock_levels.write(make_dataframe(spark, "order_messages", rows), batch_id)
    assert sorted_rows(stock_levels.table.read(spark), "units_taken", "on_hand") == [
        (3, 7)
    ]
    assert sorted_rows(stock_levels.quarantine.read(spark), "payload") == [
        (b"not json",)
    ]


def test_ledger_deduplicates_across_months_and_accepts_late_messages(spark, tmp_path):
    ledger = MessageLedger(str(tmp_path))
    delivered_batches = []
    old_row = archive_row(1)
    new_row = archive_row(2, 100 * MINUTES_PER_DAY)
    late_row = archive_row(3, -100 * MINUTES_PER_DAY)
    for batch_id, rows in {
        "a": [old_row],
        "b": [new_row],
        "c": [],
        "d": [old_row, new_row, late_row],
    }.items():
        ledger.deliver(
            make_dataframe(spark, "order_archive", rows),
            batch_id,
            [
                lambda unseen_df: delivered_batches.append(
                    sorted_rows(unseen_df, "message_id")
                )
            ],
        )
    assert delivered_batches == [[(1,)], [(2,)], [], [(3,)]]


def test_ledger_raises_on_null_message_id(spark, tmp_path):
    null_id_df = make_dataframe(
        spark, "order_archive", [archive_row(None), archive_row(None, order_id=2)]
    )
    with pytest.raises(PySparkException, match="needs message ids"):
        MessageLedger(str(tmp_path)).deliver(null_id_df, "only", [])


def test_live_table_resumes_from_checkpoint_without_double_counting(spark, tmp_path):
    def refresh_payment_count() -> int:
        stream_df = read_messages(spark, f"{tmp_path}/inbox", streaming=True)
        return HOURLY_REVENUE.catch_up(stream_df, f"{tmp_path}/live").first().payments

    add_parquet_file(
        tmp_path / "inbox", "order_messages", message_rows([payload()] * 2)
    )
    assert refresh_payment_count() == 2
    # Simulate a crash between the merge and the checkpoint commit, so Spark replays the batch.
    for commit_file in (tmp_path / "live/_progress/commits").iterdir():
        commit_file.unlink()
    assert refresh_payment_count() == 2
    add_parquet_file(tmp_path / "inbox", "order_messages", message_rows([payload()]))
    assert refresh_payment_count() == 3
