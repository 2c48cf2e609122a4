"""Helpers that repartition low-parallelism inputs and run independent writes concurrently."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Parquet is written in row groups of up to this size, and only one task can read a row group.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Caps repartitioning, because every task writes a file to each output.
MAX_TASKS_PER_ROW_GROUP = 32
# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 128 * 1024
MIN_TASK_ROWS = 20_000


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate a task count from a row count, for stages that Spark cannot size adaptively."""
    return min(get_shuffle_parallelism(spark), 1 + rows // MIN_TASK_ROWS)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size statistic: exact for file scans, estimated for derived data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file scan or micro-batch if it could otherwise leave most cores idle.

    Parsing JSON costs far more than shuffling it, so this pays off for inputs with few files. Large
    inputs already have enough row groups and are not shuffled, and tiny inputs are left unchanged
    to avoid writing small files.
    """
    size_bytes = estimate_size_bytes(df)
    row_groups = 1 + size_bytes // ROW_GROUP_BYTES
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        cores, row_groups * MAX_TASKS_PER_ROW_GROUP, size_bytes // MIN_TASK_BYTES
    )
    is_underpartitioned = num_tasks > 2 * row_groups and num_tasks > 2 * len(
        df.inputFiles()
    )
    return df.repartition(num_tasks) if is_underpartitioned else df


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse until exit. Lost blocks are recomputed from lineage."""
    cached = rows.persist()
    try:
        cached.select().write.format("noop").mode("append").save()
        yield cached
    finally:
        cached.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def fan_out(rows: DataFrame, consumers: Sequence[Callable[[DataFrame], None]]) -> None:
    """Compute ``rows`` once and run all consumers concurrently on the cached result."""
    with computed_once(rows) as cached:
        run_concurrently(
            rows.sparkSession, [partial(consumer, cached) for consumer in consumers]
        )
