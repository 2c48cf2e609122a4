"""Append-only tables for payment histories and quarantines, addressed by path or catalog name."""

from collections.abc import Iterable, Mapping
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderloom.files import Location
from orderloom.sinks.batches import CREATION_BATCH, BatchFolder
from orderloom.sources.scans import scan_files

FILE_BYTES = 128 * 1024 * 1024

TableName = tuple[str, str, str]


@dataclass(frozen=True)
class AppendTable:
    """A path-based table with idempotent batch appends; see ``BatchFolder``.

    ``options`` are passed to Spark's writer. Existing files in the directory are part of the table.
    """

    path: str
    schema: str
    _: KW_ONLY
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        if Location(spark, self.path).first_child() is None:
            self.append(empty_dataframe(spark, self.schema), CREATION_BATCH)

    def append(self, df: DataFrame, batch_id: str) -> None:
        self._folder(df.sparkSession).append(df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        if not Location(spark, self.path).exists():
            return empty_dataframe(spark, self.schema)
        return scan_files(
            spark, self.path, self.schema, self.file_format, **self.options
        )

    def batches(self, spark: SparkSession) -> set[str]:
        """Return the IDs of the batches appended so far."""
        return self._folder(spark).batches()

    def read_batches(self, spark: SparkSession, batch_ids: Iterable[str]) -> DataFrame:
        """Read only the rows added by the given batches, which must not have been compacted."""
        paths = [
            self._folder(spark).files_of(batch_id) for batch_id in sorted(batch_ids)
        ]
        return spark.read.load(paths, self.file_format, self.schema, **self.options)

    def compact(self, spark: SparkSession, file_bytes: int = FILE_BYTES) -> None:
        """Compact small files to about ``file_bytes`` each. The table must not be in use."""
        self._folder(spark).compact(self.schema, file_bytes)

    def _folder(self, spark: SparkSession) -> BatchFolder:
        return BatchFolder(Location(spark, self.path), self.file_format, self.options)


@dataclass(frozen=True)
class CatalogTable(AppendTable):
    """An append-only table registered in the catalog as ``<catalog>.<database>.<table>``.

    It is an external table, partitioned by ``batch`` if the directory is. Files are written before
    the catalog is updated, and a replayed batch completes whichever of the two steps is missing.
    """

    name: TableName

    def create(self, spark: SparkSession) -> None:
        super().create(spark)
        self._register(spark)

    def append(self, df: DataFrame, batch_id: str) -> None:
        spark = df.sparkSession
        table = _quote_table_name(self.name)
        super().append(df, batch_id)
        self._register(spark)
        if self._is_partitioned(spark):
            spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (batch = ?)",
                [batch_id],
            )
        else:
            spark.catalog.refreshTable(table)

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(_quote_table_name(self.name))
        return spark.table(_quote_table_name(self.name)).drop("batch")

    def compact(self, spark: SparkSession, file_bytes: int = FILE_BYTES) -> None:
        super().compact(spark, file_bytes)
        self._find_files(spark)

    def _is_partitioned(self, spark: SparkSession) -> bool:
        table_dir = Location(spark, self.path)
        return (table_dir / table_dir.first_child()).is_folder()

    def _register(self, spark: SparkSession) -> None:
        """Register the table and its existing data in the catalog, if not already registered."""
        if spark.catalog.tableExists(_quote_table_name(self.name)):
            return
        url = Location(spark, self.path).url()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_table_name(self.name[:-1])} LOCATION :path",
            {"path": url.rpartition("/")[0]},
        )
        partition_clause = (
            "PARTITIONED BY (batch STRING)" if self._is_partitioned(spark) else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_table_name(self.name)} ({self.schema}) "
            f"USING {_quote_table_name([self.file_format])} {partition_clause} LOCATION :path",
            {"path": url},
        )
        self._find_files(spark)

    def _find_files(self, spark: SparkSession) -> None:
        if self._is_partitioned(spark):
            spark.catalog.recoverPartitions(_quote_table_name(self.name))
        spark.catalog.refreshTable(_quote_table_name(self.name))


@dataclass(frozen=True)
class ManagedTable:
    """A catalog-managed table in any format, created as ``file_format`` if it does not exist.

    ``options`` are passed to every insert. Commit markers are stored in the ``receipts`` directory.
    The insert and its marker are not atomic, so a failure between them duplicates the batch's rows.
    """

    name: TableName
    schema: str
    receipts: str
    _: KW_ONLY
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        if not spark.catalog.tableExists(_quote_table_name(self.name)):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_table_name(self.name[:-1])}"
            )
            empty_dataframe(spark, self.schema).write.saveAsTable(
                _quote_table_name(self.name), self.file_format, **self.options
            )

    def append(self, df: DataFrame, batch_id: str) -> None:
        spark = df.sparkSession
        commit_marker = Location(spark, self.receipts) / f"batch={batch_id}"
        if not commit_marker.exists():
            self.create(spark)
            # Only a SQL INSERT passes write options through to an existing table.
            option_pairs = ", ".join(
                f"{_quote_table_name([key])} = ?" for key in self.options
            )
            with_clause = f"WITH ({option_pairs})" if option_pairs else ""
            insert_sql = f"INSERT INTO {_quote_table_name(self.name)} {with_clause} BY NAME SELECT * FROM {{rows}}"
            spark.sql(insert_sql, list(self.options.values()), rows=df)
            commit_marker.make_folder()

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(_quote_table_name(self.name))
        return spark.table(_quote_table_name(self.name))


def require_catalog(spark: SparkSession, catalog: str) -> None:
    config_key = f"spark.sql.catalog.{catalog}"
    if catalog.lower() != "spark_catalog" and not spark.conf.get(config_key, ""):
        raise ValueError(f"no catalog {catalog!r} is set up; see {config_key}")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame, built in the JVM to avoid starting a Python worker."""
    return spark.range(0).selectExpr(
        f"inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))"
    )


def _quote_table_name(name_parts: Iterable[str]) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)
