"""A SparkSession configured for this library. Any other session works as well."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keeps generated code cached across batches when several jobs share a session.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "orderloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resource settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
