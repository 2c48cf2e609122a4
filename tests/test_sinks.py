"""Unit tests for sources and sinks."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from orderloom.files import Location
from orderloom.sinks.merge import MergeTable
from orderloom.sinks.tables import AppendTable
from orderloom.sinks.topics import KafkaTopic, LineTopic, open_topic
from orderloom.sources.messages import (
    from_kafka_records,
    read_messages,
    parse_kafka_url,
)
from tests.support import to_multiset, collect_dicts, messages, shuffle_files


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("units").alias("units"))


def make_unit_rows(spark, count):
    return spark.range(count).withColumn("units", lit(1))


def test_failed_append_leaves_no_partial_rows(spark, tmp_path):
    table = AppendTable(str(tmp_path), "id BIGINT")
    df = spark.range(0, 100, 1, 4)
    with pytest.raises(PySparkException):
        table.append(df.where(assert_true(col("id") < 99).isNull()), "only")
    assert table.read(spark).isEmpty()
    table.append(df, "only")
    assert to_multiset(table.read(spark)) == to_multiset(df)


@pytest.mark.parametrize("batch", ["", "a/../b", "12:30", "*"])
def test_append_rejects_invalid_batch_name(spark, tmp_path, batch):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(str(tmp_path), "id BIGINT").append(spark.range(1), batch)


def test_append_rejects_directory_with_incompatible_partitioning(spark, tmp_path):
    spark.range(2).withColumn("day", lit(1)).write.parquet(
        f"{tmp_path}/t", partitionBy="day"
    )
    with pytest.raises(ValueError, match="subfolder day=1"):
        AppendTable(f"{tmp_path}/t", "id BIGINT").append(spark.range(1), "new")


@pytest.mark.parametrize("is_plain", [False, True])
@pytest.mark.parametrize("failing_move", [1, 3, 8])
def test_compaction_recovers_from_failure_and_keeps_appends_idempotent(
    spark, tmp_path, monkeypatch, is_plain, failing_move
):
    table = AppendTable(f"{tmp_path}/table", "id BIGINT")
    rows = spark.range(0, 4, 1, 2)
    if is_plain:
        rows.write.parquet(table.path)
    for batch in "ab" if is_plain else "abc":
        table.append(rows, batch)

    move_counter = iter(range(1, 99))
    original_move_to = Location.move_to

    def flaky_move_to(source, target):
        if next(move_counter) == failing_move:
            raise ConnectionError
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", flaky_move_to)
    with pytest.raises(ConnectionError):
        table.compact(spark)
    table.compact(spark)
    (compacted_file,) = table.read(spark).inputFiles()
    table.compact(spark)
    table.append(rows, "a")
    assert table.read(spark).inputFiles() == [compacted_file]
    table.append(rows, "d")
    assert to_multiset(spark.read.parquet(table.path).select("id")) == {
        (id_,): 4 for id_ in range(4)
    }


def test_compaction_skips_large_files(spark, tmp_path):
    table = AppendTable(str(tmp_path), "id BIGINT")
    table.append(spark.range(0, 5_000, 1, 1), "large")
    (large_file,) = table.read(spark).inputFiles()
    table.append(spark.range(0, 40, 1, 40), "small")
    table.compact(spark, file_bytes=8_000)
    files = table.read(spark).inputFiles()
    assert (
        large_file in files and len(files) == 2 and table.read(spark).count() == 5_040
    )


def test_compaction_task_input_does_not_exceed_target_size(spark, tmp_path):
    table = AppendTable(str(tmp_path), "note STRING")
    file_bytes = 32_000
    # Dictionary encoding stores each string once per file, but a shuffle would repeat it per row.
    rows = spark.range(0, 120_000, 1, 24).selectExpr(
        "sha2(string(id % 50), 256) AS note"
    )
    table.append(rows, "small")
    with shuffle_files(spark) as shuffle_sizes:
        table.compact(spark, file_bytes)
    assert sum(shuffle_sizes.values()) == 0

    merges = [
        merge.glob("replaced/*/*.parquet") for merge in (tmp_path / "_merges").iterdir()
    ]
    bytes_read = [sum(file.stat().st_size for file in files) for files in merges]
    assert len(bytes_read) > 1 and 0 < max(bytes_read) <= file_bytes
    assert (
        sum(4 * size < file_bytes for _, size in Location(spark, table.path).files())
        <= 1
    )
    assert to_multiset(table.read(spark)) == to_multiset(rows)


@pytest.mark.parametrize("is_plain", [False, True])
@pytest.mark.parametrize("failing_move", [2, 6, 14])
def test_compaction_with_multiple_merges_recovers_from_failure(
    spark, tmp_path, monkeypatch, is_plain, failing_move
):
    table = AppendTable(f"{tmp_path}/table", "id BIGINT")
    rows = spark.range(0, 1_500, 1, 15)
    if is_plain:
        rows.write.parquet(table.path)
    else:
        table.append(rows, "small")
    table_dir = Location(spark, table.path)
    file_bytes = 5 * max(size for _, size in table_dir.files())
    move_counter = iter(range(1, 99))
    original_move_to = Location.move_to

    def flaky_move_to(source, target):
        if next(move_counter) == failing_move:
            raise ConnectionError
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", flaky_move_to)
    with pytest.raises(ConnectionError):
        table.compact(spark, file_bytes)
    table.compact(spark, file_bytes)
    files = dict(table_dir.files())
    table.compact(spark, file_bytes)
    assert dict(table_dir.files()) == files and len(files) == 3
    assert to_multiset(table.read(spark)) == to_multiset(rows)


def test_merge_is_idempotent_per_batch(spark, tmp_path):
    table = MergeTable(str(tmp_path), "id BIGINT, units BIGINT", add_up)
    assert table.read(spark).isEmpty()
    for batch, count in [("a", 2), ("a", 2), ("b", 3), ("b", 3), ("a", 2)]:
        table.merge(make_unit_rows(spark, count), batch)
    assert sorted(to_multiset(table.read(spark)).elements()) == [(0, 2), (1, 2), (2, 1)]


def test_small_batches_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = MergeTable(str(tmp_path), "id BIGINT, units BIGINT", add_up)
    table.merge(make_unit_rows(spark, 50_000), "opening")
    initial_files = set(table.read(spark).inputFiles())
    for batch_number in range(1, 8):
        table.merge(make_unit_rows(spark, 1), f"small-{batch_number}")
        totals = table.read(spark).agg(F.count("*"), F.sum("units")).first()
        assert tuple(totals) == (50_000, 50_000 + batch_number)
        active_files = set(table.read(spark).inputFiles())
        assert (
            initial_files <= active_files
            and len({Path(file).parent for file in active_files}) <= 3
        )


def test_deleting_superseded_files_preserves_table_contents(spark, tmp_path):
    table = MergeTable(str(tmp_path), "id BIGINT, units BIGINT", add_up)
    for batch in "abcd":
        table.merge(make_unit_rows(spark, 100), batch)
        for file in table.superseded(spark):
            Path(file).unlink()
    table.merge(make_unit_rows(spark, 100), "a")
    assert len({file.parent for file in tmp_path.rglob("part-*")}) == 2
    assert to_multiset(table.read(spark).select("units")) == {(4,): 100}


def test_line_topic_preserves_all_bytes_except_line_breaks(spark, tmp_path):
    # Synthetic payloads, some of which are deliberately invalid UTF-8.
    payloads = [b"", b" ", b"a\r\nb\n", b"\xff\n\xc3", b"\xf0\r\x00", "é ".encode()]
    topic = LineTopic(str(tmp_path))
    topic.append(messages(spark, payloads), "only")
    lines = [row["payload"] for row in collect_dicts(topic.read(spark), "payload")]
    assert lines == sorted(
        raw.replace(b"\r", b" ").replace(b"\n", b" ") for raw in payloads
    )


@pytest.mark.parametrize("files", [1, 4, 21])
def test_line_topic_preserves_byte_order_mark_on_any_line(spark, tmp_path, files):
    payloads = messages(
        spark, [f"\ufeff{{{number}}}".encode() for number in range(20)] + [b"{}"]
    )
    topic = LineTopic(str(tmp_path))
    topic.append(payloads.repartition(files), "only")
    assert to_multiset(topic.read(spark).select("payload")) == to_multiset(
        payloads.select("payload")
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_file_topic_round_trips_payload_in_each_format(spark, tmp_path, file_format):
    topic = open_topic(str(tmp_path), file_format, compression="snappy")
    topic.append(messages(spark, [b'{"a": "b, c"}']), "only")
    assert list(to_multiset(topic.read(spark))) == [
        (None, None, None, b'{"a": "b, c"}')
    ]


def test_source_without_payload_column_raises(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/ids")
    with pytest.raises(ValueError, match="payload or value"):
        read_messages(spark, f"{tmp_path}/ids", streaming=True)


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    publish_time = datetime(2024, 4, 1, tzinfo=UTC)
    records = {
        "key": [b"shop-1", None, None],
        "value": [b"{}", None, b"x"],
        "partition": pa.array([0, 1, 1], pa.int32()),
        "offset": [5, 5, 6],
        "timestamp": [publish_time] * 3,
    }
    rows = collect_dicts(
        from_kafka_records(spark.createDataFrame(pa.table(records))), "message_id"
    )
    assert len({row.pop("message_id") for row in rows}) == 3
    assert [tuple(row.values()) for row in rows] == [
        (publish_time, "shop-1", b"{}"),
        (publish_time, None, b""),
        (publish_time, None, b"x"),
    ]


def test_topic_url_parsing():
    assert parse_kafka_url("kafka://a:9092,b:9092/orders") == (
        "a:9092,b:9092",
        "orders",
    )
    assert open_topic("kafka://a:9092/stock") == KafkaTopic("kafka://a:9092/stock")
    assert open_topic("feeds/stock") == LineTopic("feeds/stock")
    with pytest.raises(ValueError):
        parse_kafka_url("kafka://a:9092")
