"""A data directory that supports appending named batches and compacting small files."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from orderloom.files import Location
from orderloom.plans.parallelism import run_concurrently

_PARTITION_PREFIX = "batch="
# The empty batch that creates an output before any rows are written.
CREATION_BATCH = "created"


@dataclass(frozen=True)
class BatchFolder:
    """A directory where each batch is written once, atomically, and is visible to any reader.

    A new directory gets a ``batch=<name>`` subdirectory per batch. Partition discovery ignores
    files alongside such subdirectories, so a directory with pre-existing files keeps a flat layout
    instead: each batch is committed under the hidden ``_batches`` directory, and its files are
    then moved to the root.
    """

    root: Location
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append the batch. If it is already committed, only complete any pending file moves."""
        if not re.fullmatch(r"[\w.-]+", batch_name, re.ASCII):
            raise ValueError(
                f"a batch name may only hold letters, digits and _.- but is {batch_name!r}"
            )
        batch_dir = self._home() / f"{_PARTITION_PREFIX}{batch_name}"
        if not batch_dir.exists():
            batch_dir.publish(df, self.file_format, **self.options)
        self._release(batch_dir, batch_name)

    def batches(self) -> set[str]:
        return {
            name.removeprefix(_PARTITION_PREFIX) for name in self._home().children()
        }

    def files_of(self, batch_name: str) -> str:
        """Return a path or glob for a batch's files, valid until they are compacted."""
        is_flat = self._home() is not self.root
        return (
            self.root
            / (
                f"part-{batch_name}~*"
                if is_flat
                else f"{_PARTITION_PREFIX}{batch_name}"
            )
        ).path

    def compact(self, schema: str, file_bytes: int) -> None:
        """Merge files smaller than a quarter of ``file_bytes`` until at most one remains.

        Each merge is a single task that rewrites up to ``file_bytes`` of input as one file. This
        avoids a shuffle, where rows can take many times the space they take in a data file.

        A merge records which files it replaces and commits its result before moving anything, so
        the next call can complete an interrupted merge. Until then, and while files are being
        moved, readers see incomplete data. Replaced files stay under ``_merges`` for a retention
        job to expire, and all batch names are preserved.
        """
        merges_dir = self.root / "_merges"
        for name in merges_dir.children():
            self._swap(merges_dir / name)
        spark = self.root.spark
        cores = spark.sparkContext.defaultParallelism
        while groups := self._small_files(file_bytes):
            for start in range(0, len(groups), cores):
                tasks = [
                    (merges_dir / uuid.uuid4().hex, group)
                    for group in groups[start : start + cores]
                ]
                run_concurrently(
                    spark, [partial(self._merge, *task, schema) for task in tasks]
                )
                for merge_dir, _ in tasks:
                    self._swap(merge_dir)

    def _small_files(self, file_bytes: int) -> list[list[str]]:
        """Bin-pack small files into groups of two or more totalling at most ``file_bytes``."""
        groups, remaining_bytes = [[]], file_bytes
        for name, size in sorted(self.root.files()):
            if 4 * size < file_bytes:
                if size > remaining_bytes:
                    groups.append([])
                    remaining_bytes = file_bytes
                groups[-1].append(name)
                remaining_bytes -= size
        return [group for group in groups if len(group) > 1]

    def _merge(self, merge_dir: Location, file_names: list[str], schema: str) -> None:
        (merge_dir / "replaces").write_lines(file_names)
        paths = [(self.root / name).path for name in file_names]
        df = self.root.spark.read.load(paths, self.file_format, schema, **self.options)
        (merge_dir / "result").publish(df.coalesce(1), self.file_format, **self.options)

    def _home(self) -> Location:
        """Return the parent directory of the batch directories."""
        hidden_dir = self.root / "_batches"
        if hidden_dir.exists():
            return hidden_dir
        first_child = self.root.first_child()
        if first_child is None or first_child.startswith(_PARTITION_PREFIX):
            return self.root
        if (self.root / first_child).is_folder():
            raise ValueError(
                f"cannot append to {self.root.path}: it has the subfolder {first_child}"
            )
        return hidden_dir

    def _release(self, batch_dir: Location, batch_name: str) -> None:
        """Move a batch's committed files to their final location, making them visible to readers."""
        if self._home() is not self.root:
            for name in batch_dir.children():
                (batch_dir / name).move_to(
                    self.root / f"part-{batch_name}~{name.removeprefix('part-')}"
                )
        elif not (
            partition_dir := self.root / f"{_PARTITION_PREFIX}{batch_name}"
        ).exists():
            batch_dir.move_to(partition_dir)

    def _swap(self, merge_dir: Location) -> None:
        if not (merge_dir / "result").children():
            return
        # Keep the layout detectable while the root has no data files to infer it from.
        self._home().make_folder()
        for name in (merge_dir / "replaces").read_lines():
            if (self.root / name).exists():
                (self.root / name).move_to(merge_dir / "replaced" / name)
        self._release(
            merge_dir / "result", f"merged-{merge_dir.path.rpartition('/')[2]}"
        )
