"""Integration tests for the order job: output creation, restarts, failures and the CLI."""

import logging
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom import (
    accepted,
    decode_orders,
    enrich_orders,
    route_payments,
    validate_orders,
)
from orderloom.cli import main
from orderloom.jobs.launcher import Deployment
from orderloom.jobs.order_job import OrderJob
from orderloom.jobs.readback import read_all_outputs
from orderloom.schemas import HISTORY_NAMES, PAYMENT_SCHEMA
from orderloom.sinks.topics import LineTopic
from orderloom.sources.messages import read_messages, read_stock_updates
from tests.support import (
    add_parquet_file,
    to_multiset,
    make_dataframe,
    message_rows,
    messages,
    payload,
)

# Synthetic payload that is deliberately invalid UTF-8.
MALFORMED_PAYLOAD = b'{"customer_name": "\xe9"'


class FailingSink:
    """A sink that simulates an outage by raising on every append."""

    def create(self, spark):
        pass

    def append(self, df, batch):
        raise ConnectionError("sink is down")


def send_orders(input_dir, *order_ids, **overrides):
    """Write an input file with one message per order, using the order ID as the message ID."""
    rows = [
        message_rows([payload(order_id=id_, **overrides)], id_)[0] for id_ in order_ids
    ]
    add_parquet_file(input_dir, "order_messages", rows)


def catch_up(spark, job, input_dir, checkpoint_dir):
    stream_df = read_messages(
        spark, str(input_dir), streaming=True, maxFilesPerTrigger=1
    )
    job.start(stream_df, str(checkpoint_dir)).awaitTermination()


def read_output_order_ids(spark, job) -> dict[str, list]:
    """Return the sorted order IDs for each non-empty output."""
    ids_by_output = {}
    for row in read_all_outputs(spark, job).orderBy("order_id").collect():
        ids_by_output.setdefault(row.target, []).append(row.order_id)
    return ids_by_output


def get_file_mtimes(folder) -> dict:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("part-*")}


def test_creates_empty_history_tables_with_payment_schema(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    catch_up(
        spark,
        OrderJob.in_folder(str(tmp_path)),
        tmp_path / "inbox",
        tmp_path / "progress",
    )
    for name in HISTORY_NAMES.values():
        history_df = spark.read.parquet(str(tmp_path / name), recursiveFileLookup=True)
        assert history_df.schema == StructType.fromDDL(PAYMENT_SCHEMA)
        assert history_df.isEmpty()


def test_catch_up_creates_outputs_for_empty_input(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = read_messages(spark, f"{tmp_path}/inbox", streaming=True)
    OrderJob.in_folder(f"{tmp_path}/outputs").catch_up(
        stream_df, f"{tmp_path}/progress"
    )
    created = {
        folder.name
        for folder in (tmp_path / "outputs").iterdir()
        if get_file_mtimes(folder)
    }
    assert created == {*HISTORY_NAMES.values(), "stock_updates", "rejects"}


def test_quarantines_malformed_payload_and_processes_valid_messages(spark, tmp_path):
    job = OrderJob.in_folder(str(tmp_path))
    job.run(
        messages(
            spark,
            [payload(), MALFORMED_PAYLOAD, payload(order_id=2, order_currency="JPY")],
        )
    )

    assert read_output_order_ids(spark, job) == {
        "USD": [1],
        "stock": [1, 2],
        "rejects": [None],
    }
    rejected_row = job.quarantine.read(spark).first()
    assert (rejected_row.message_id, rejected_row.payload) == (1, MALFORMED_PAYLOAD)
    for file in (tmp_path / HISTORY_NAMES["USD"]).rglob("*.parquet"):
        assert spark.read.parquet(str(file)).schema == StructType.fromDDL(
            PAYMENT_SCHEMA
        )


def test_logs_outcome_counts_per_batch(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "orderloom"):
        OrderJob.in_folder(str(tmp_path)).run(
            messages(spark, [payload(), payload(), b""]), "first"
        )
    assert "batch first: {'accepted': 2, 'malformed_message': 1}" in caplog.messages


@pytest.mark.parametrize(
    "skip_redeliveries, expected", [(False, [1, 1, 2]), (True, [1, 2])]
)
def test_cache_eviction_mid_batch_loses_no_rows(
    spark, tmp_path, skip_redeliveries, expected
):
    class CacheClearingTopic(LineTopic):
        def append(self, df, batch):
            spark.catalog.clearCache()
            super().append(df, batch)

    job = OrderJob.in_folder(str(tmp_path), skip_redeliveries=skip_redeliveries)
    job = replace(job, stock_feed=CacheClearingTopic(job.stock_feed.path))
    send_orders(tmp_path / "inbox", 1)
    send_orders(tmp_path / "inbox", 1, 2)
    catch_up(spark, job, tmp_path / "inbox", tmp_path / "progress")
    assert read_output_order_ids(spark, job) == {"USD": expected, "stock": expected}


@pytest.mark.parametrize("batch", [None, "backlog"])
def test_payments_and_stock_jobs_can_share_dataset(spark, tmp_path, batch):
    send_orders(tmp_path / "inbox", 1)
    send_orders(tmp_path / "inbox", 2, without=["order_items"])
    deployment = Deployment(
        f"{tmp_path}/inbox", str(tmp_path), skip_redeliveries=True, batch=batch
    )
    replace(deployment, only="payments").run(spark)
    replace(deployment, only="stock").run(spark)
    assert read_output_order_ids(spark, deployment.job()) == {
        "USD": [1, 2],
        "stock": [1],
        "rejects": [None],
    }


def test_registering_existing_history_table_includes_earlier_batches(spark, tmp_path):
    unregistered = Deployment(
        f"{tmp_path}/inbox", str(tmp_path), dataset="registered_later"
    )
    registered = replace(unregistered, register=True)
    for order_id, deployment in enumerate([unregistered, registered], 1):
        send_orders(tmp_path / "inbox", order_id)
        deployment.run(spark)
    assert read_output_order_ids(spark, registered.job()) == {
        "USD": [1, 2],
        "stock": [1, 2],
    }


def test_runs_append_and_named_batches_are_idempotent(spark, tmp_path):
    job = OrderJob.in_folder(str(tmp_path))
    duplicates_df = messages(spark, [payload(), payload()])
    job.run(duplicates_df)
    job.run(duplicates_df, "backlog")
    job.run(duplicates_df, "backlog")
    assert read_output_order_ids(spark, job) == {"USD": [1] * 4, "stock": [1] * 4}


@pytest.mark.parametrize(
    "skip_redeliveries, expected", [(False, [1, 1, 2, 2, 3]), (True, [1, 2, 3])]
)
def test_restart_completes_partially_written_batch(
    spark, tmp_path, skip_redeliveries, expected
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "outputs"
    checkpoint_dir = tmp_path / "progress"
    job = OrderJob.in_folder(str(output_dir), skip_redeliveries=skip_redeliveries)
    send_orders(input_dir, 1)
    catch_up(spark, job, input_dir, checkpoint_dir)

    send_orders(input_dir, 1, 2, 2)
    with pytest.raises(StreamingQueryException, match="sink is down"):
        catch_up(
            spark, replace(job, stock_feed=FailingSink()), input_dir, checkpoint_dir
        )
    assert read_output_order_ids(spark, job) == {"USD": expected[:-1], "stock": [1]}
    mtimes_before_restart = get_file_mtimes(output_dir)

    send_orders(input_dir, 3)
    catch_up(spark, job, input_dir, checkpoint_dir)
    assert read_output_order_ids(spark, job) == {"USD": expected, "stock": expected}
    mtimes_after_restart = get_file_mtimes(output_dir)
    assert mtimes_before_restart.items() <= mtimes_after_restart.items()

    catch_up(spark, job, input_dir, checkpoint_dir)
    assert get_file_mtimes(output_dir) == mtimes_after_restart


@pytest.mark.parametrize("skip_redeliveries, expected", [(False, [1, 1]), (True, [1])])
def test_new_checkpoint_does_not_overwrite_output(
    spark, tmp_path, skip_redeliveries, expected
):
    job = OrderJob.in_folder(str(tmp_path), skip_redeliveries=skip_redeliveries)
    send_orders(tmp_path / "inbox", 1)
    catch_up(spark, job, tmp_path / "inbox", tmp_path / "first")
    catch_up(spark, job, tmp_path / "inbox", tmp_path / "second")
    assert read_output_order_ids(spark, job) == {"USD": expected, "stock": expected}


def test_appends_to_externally_written_history_table(spark, tmp_path):
    existing_row = {"order_id": 99, "order_address": [], "cost_total": 0.1 + 0.2}
    history_dir = tmp_path / "spark_catalog" / "continued" / HISTORY_NAMES["USD"]
    add_parquet_file(history_dir, "usd_payments", [existing_row])
    send_orders(tmp_path / "inbox", 1)
    deployment = Deployment(
        f"{tmp_path}/inbox", str(tmp_path), dataset="continued", register=True
    )
    deployment.run(spark)
    for df in (
        deployment.job().histories["USD"].read(spark),
        spark.read.parquet(str(history_dir)),
        spark.table(deployment.table_names()["USD"]),
    ):
        totals_df = df.select("order_id", "cost_total")
        assert sorted(to_multiset(totals_df).elements()) == [
            (1, 15.75),
            (99, 0.1 + 0.2),
        ]


def test_formats_and_options_propagate_to_source_tables_and_topic(spark, tmp_path):
    values_df = messages(spark, [payload(), MALFORMED_PAYLOAD]).select(
        col("payload").alias("value")
    )
    values_df.write.orc(f"{tmp_path}/inbox/nested")
    values_df.write.parquet(f"{tmp_path}/inbox/ignored")
    existing_df = make_dataframe(
        spark, "usd_payments", [{"order_id": 99, "order_address": []}]
    )
    existing_df.select(*reversed(existing_df.columns)).write.saveAsTable(
        "dollars", "orc"
    )
    deployment = Deployment.from_arguments(
        [
            f"--input={tmp_path}/inbox",
            "--input-format=orc",
            "--input-options=pathGlobFilter=*.orc",
        ]
        + [
            f"--warehouse={tmp_path}",
            "--dataset=default",
            "--output1=dollars",
            "--managed",
        ]
        + [
            "--table-options",
            "compression=lz4",
            "--topic-options",
            "compression=gzip",
            "x=y=z",
        ]
        + ["--batch=only"]
    )
    deployment.run(spark)
    deployment.run(spark)

    assert read_output_order_ids(spark, deployment.job()) == {
        "USD": [1, 99],
        "stock": [1],
        "rejects": [None],
    }
    assert any(
        file.endswith(".lz4.orc") for file in spark.table("dollars").inputFiles()
    )
    feed_df = deployment.job().stock_feed.read(spark)
    assert all(file.endswith(".txt.gz") for file in feed_df.inputFiles())


@pytest.mark.parametrize("mode", ["register", "managed"])
def test_rejects_unknown_catalog_before_writing(spark, tmp_path, mode):
    send_orders(tmp_path / "inbox", 1)
    deployment = Deployment(
        f"{tmp_path}/inbox", f"{tmp_path}/out", project="shop", **{mode: True}
    )
    with pytest.raises(ValueError, match="no catalog 'shop'"):
        deployment.run(spark)
    assert not (tmp_path / "out").exists()


def test_history_table_can_be_configured_for_any_currency(spark, tmp_path):
    job = OrderJob.in_folder(str(tmp_path), tables={"JPY": "yen"}, include_charges=True)
    job.run(
        messages(
            spark, [payload(order_currency="JPY"), payload(["customer_ip"], order_id=2)]
        )
    )
    assert read_output_order_ids(spark, job) == {"JPY": [1], "stock": [1, 2]}
    assert job.histories["JPY"].read(spark).first().cost_total == 21.25


def test_stock_feed_can_be_consumed_as_stream(spark, tmp_path):
    job = OrderJob.in_folder(str(tmp_path), tables={})
    job.run(
        messages(
            spark, [payload(), payload(order_id=None, order_items=[{"id": None}, {}])]
        )
    )
    received = []
    updates_df = read_stock_updates(spark, job.stock_feed.path, "text", streaming=True)
    writer = updates_df.select("order_id", "items_list").writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: received.extend(to_multiset(batch_df).elements())
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert sorted(received, key=str) == [(1, (7, 3)), (None, (None,))]


def test_streaming_transformations_match_batch_results(spark, awkward_dir, tmp_path):
    def build_eur_payments(streaming: bool):
        raw_df = read_messages(
            spark, f"{awkward_dir}/order_messages.parquet", streaming=streaming
        )
        return route_payments(
            enrich_orders(accepted(validate_orders(decode_orders(raw_df))))
        )["EUR"]

    writer = build_eur_payments(streaming=True).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/euros", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert (
        to_multiset(spark.read.parquet(f"{tmp_path}/euros"))
        == to_multiset(build_eur_payments(streaming=False))
        != {}
    )


def test_streaming_query_keeps_catalog_tables_up_to_date(spark, tmp_path):
    send_orders(tmp_path / "inbox", 1)
    arguments = [
        f"--input={tmp_path}/inbox",
        f"--warehouse={tmp_path}",
        "--dataset=live",
    ]
    arguments += ["--register", "--every=100 milliseconds"]
    query = Deployment.from_arguments(arguments).start(spark)
    table_name = f"live.{HISTORY_NAMES['USD']}"
    try:
        query.processAllAvailable()
        assert spark.table(table_name).count() == 1
        send_orders(tmp_path / "inbox", 2, 3)
        deadline = time.monotonic() + 120
        while spark.table(table_name).count() < 3 and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.table(table_name).agg(F.sum("order_id")).first()[0] == 6


def test_cli_processes_jsonl_input(spark, tmp_path):
    prices = [{"price": 0.1}, {"price": 0.2}]
    lines = [payload(order_currency="EUR", order_items=prices), b"", MALFORMED_PAYLOAD]
    (tmp_path / "backlog.jsonl").write_bytes(b"\n".join(lines))
    main(
        [
            "orders",
            f"--input={tmp_path}/backlog.jsonl",
            "--input-format=text",
            "--batch=backlog",
        ]
        + [
            f"--warehouse={tmp_path}",
            "--project=shop",
            "--dataset=billing",
            "--output2=euros",
        ]
        + ["--only=payments", "--unrounded"]
    )
    dataset_dir = tmp_path / "shop" / "billing"
    assert spark.read.parquet(f"{dataset_dir}/euros").first().cost_total == 0.1 + 0.2
    rejects_df = spark.read.parquet(f"{dataset_dir}/rejects").select("payload")
    assert sorted(to_multiset(rejects_df).elements()) == [(b"",), (MALFORMED_PAYLOAD,)]
    assert not (dataset_dir / "stock_updates").exists()


@pytest.mark.parametrize(
    "flags",
    [
        ["--output1=same", "--output2=same"],
        ["--input-format=text", "--skip-redeliveries"],
    ],
)
def test_rejects_arguments_that_would_cause_data_loss(flags):
    with pytest.raises(SystemExit):
        Deployment.from_arguments(["--input=orders", "--warehouse=tables", *flags])


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "usd_payment_history: The USD payment history" in capsys.readouterr().out
    main(["run", "order_totals", awkward_dir, f"--output={tmp_path}/totals"])
    assert "cost_total" in spark.read.parquet(f"{tmp_path}/totals").columns


def test_cli_accepts_target_only_for_queries_that_write_to_sinks(
    spark, awkward_dir, tmp_path
):
    main(["run", "stock_update_job", awkward_dir, f"--target={tmp_path}/job"])
    assert get_file_mtimes(tmp_path / "job" / "stock_updates")
    with pytest.raises(SystemExit):
        main(["run", "order_totals", awkward_dir, f"--target={tmp_path}/report"])
