"""Keyed Parquet tables that are updated incrementally from a stream."""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.files import Location
from orderloom.sinks.tables import empty_dataframe

# A segment is compacted once the newer segments add up to this fraction of its size.
COMPACTION_RATIO = 0.5


class _Segment(NamedTuple):
    """A directory holding the combined rows of table versions ``first`` through ``last``."""

    first: int
    last: int
    batch: str
    path: str


@dataclass(frozen=True)
class MergeTable:
    """A table with one row per key, into which batches of changes are merged exactly once.

    ``combine`` reduces rows of the table's schema to one per key. It must be commutative and
    associative (e.g. a sum, a maximum or the latest record).

    Plain Parquet has no ``MERGE INTO``, and rewriting a large table for every micro-batch would
    be too expensive. Instead, each merge writes one segment, and segments are merged on read.
    A merge also compacts small recent segments, which keeps the segment count logarithmic.
    Segments are immutable, so readers always see a consistent snapshot and failures lose no data.
    """

    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, changes: DataFrame, batch_id: str) -> None:
        """Merge a batch into the table, skipping it if it is already committed."""
        spark = changes.sparkSession
        # Markers record the versions a batch has attempted, to avoid searching every segment.
        attempts_dir = Location(spark, f"{self.path}/_attempts/batch={batch_id}")
        attempted = (
            self._folder(spark, int(version)) for version in attempts_dir.children()
        )
        if any(segment and segment.batch == batch_id for segment in attempted):
            return
        active_segments = self._in_use(spark)
        first_version = last_version = (
            active_segments[0].last + 1 if active_segments else 0
        )
        if to_compact := _select_segments_to_compact(spark, active_segments):
            first_version = to_compact[-1].first
            changes = self._scan(spark, to_compact).unionByName(
                changes, allowMissingColumns=True
            )
        (attempts_dir / str(last_version)).make_folder()
        target = Location(
            spark, f"{self.path}/{last_version:010d}/{first_version:010d}.{batch_id}"
        )
        target.publish(self.combine(changes))

    def is_new(self, spark: SparkSession) -> bool:
        return self._folder(spark, 0) is None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the table."""
        segments = self._in_use(spark)
        df = self._scan(spark, segments)
        return df if len(segments) <= 1 else self.combine(df)

    def read_uncombined(self, spark: SparkSession) -> DataFrame:
        """Read the active segments without combining them, so keys may be duplicated."""
        return self._scan(spark, self._in_use(spark))

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the files the current snapshot no longer uses, for a retention job to expire."""
        active = self._in_use(spark)
        segments = (
            self._folder(spark, version)
            for version in range(active[0].last if active else 0)
        )
        stale_dirs = (
            Location(spark, segment.path)
            for segment in segments
            if segment not in active
        )
        return [
            f"{directory.path}/{name}"
            for directory in stale_dirs
            for name in directory.children()
        ]

    def _folder(self, spark: SparkSession, version: int) -> _Segment | None:
        """Return the segment written at ``version``, or None if there is no such version."""
        version_dir = Location(spark, f"{self.path}/{version:010d}")
        if name := version_dir.first_child():
            first_version, batch_id = name.split(".", 1)
            return _Segment(
                int(first_version), version, batch_id, f"{version_dir.path}/{name}"
            )
        return None

    def _in_use(self, spark: SparkSession) -> list[_Segment]:
        """Return the segments not superseded by compaction, newest first, without a full listing."""

        def is_missing(version: int) -> bool:
            return self._folder(spark, version) is None

        upper_bound = next(2**power for power in count() if is_missing(2**power - 1))
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing) - 1
        )
        active_segments = []
        while version >= 0:
            active_segments.append(self._folder(spark, version))
            version = active_segments[-1].first - 1
        return active_segments

    def _scan(self, spark: SparkSession, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(segment.path for segment in segments)
        )


def _select_segments_to_compact(
    spark: SparkSession, segments: list[_Segment]
) -> list[_Segment]:
    """Return the newest segments that are due for compaction. ``segments`` must be newest first."""
    selected, newer_bytes = [], 0
    for segment in segments:
        segment_bytes = Location(spark, segment.path).size_in_bytes()
        if selected and newer_bytes < COMPACTION_RATIO * segment_bytes:
            break
        selected.append(segment)
        newer_bytes += segment_bytes
    return selected if len(selected) > 1 else []
