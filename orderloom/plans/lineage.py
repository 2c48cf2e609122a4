"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

import gc
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.files import Location, temporary_folder

# Minimum interval between garbage collections, and the maximum fraction of time spent on them.
_CLEANUP_SECONDS = 2.0
_CLEANUP_TIME_FRACTION = 0.1


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orderloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/orderloom/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, target: str | None, prefix: str) -> str:
    """Return ``target``, or a new scratch directory if none is given.

    This is for jobs that cannot append to existing output, so a non-empty ``target`` is an error.
    """
    if target and Location(spark, target).first_child():
        raise FileExistsError(f"{target} is not empty; this job needs a new folder")
    return target or new_scratch_dir(spark, prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet for column pruning and size stats."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, prefix)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet snapshot of ``rows`` that is deleted on exit."""
    spark = rows.sparkSession
    with temporary_folder(
        Location(spark, get_checkpoint_dir(spark)) / "orderloom"
    ) as temp_dir:
        rows.write.parquet(temp_dir.path)
        yield spark.read.schema(rows.schema).parquet(temp_dir.path)


@contextmanager
def prompt_cleanup(spark: SparkSession) -> Iterator[None]:
    """Run periodic GC during the block, so that Spark promptly deletes unreferenced shuffle files.

    Spark only detects them when the driver JVM runs garbage collection, which may not happen for
    half an hour. ``spark.cleaner.periodicGC.interval`` cannot be set on a running session.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        interval = _CLEANUP_SECONDS
        while not stop_event.wait(interval):
            start_time = time.monotonic()
            gc.collect()
            spark._jvm.System.gc()
            interval = max(
                _CLEANUP_SECONDS,
                (time.monotonic() - start_time) / _CLEANUP_TIME_FRACTION,
            )

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()
