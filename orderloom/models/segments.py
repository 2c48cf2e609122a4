"""Segment customers by order frequency, volume and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, isnotnull, lit, log1p, stddev_pop

from orderloom.functions.items import item_count
from orderloom.functions.times import utc_day
from orderloom.operators.deliveries import days_before_latest, deduplicate_messages
from orderloom.plans.lineage import checkpoint
from orderloom.sources.tables import read_table

FEATURE_COLUMNS = ("messages", "item_count", "days_idle")


def compute_customer_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's message count, item count and days since their last order."""
    named_orders = orders.where(isnotnull("customer_name"))
    items = item_count().alias("items")
    day = utc_day().alias("day")
    return (
        deduplicate_messages(named_orders, "customer_name", items, day)
        .groupBy("customer_name")
        .agg(
            count("*").alias("messages"),
            F.sum("items").alias("item_count"),
            F.max("day").alias("last_day"),
        )
        .withColumn("days_idle", days_before_latest("last_day", orders))
        .drop("last_day")
    )


def assign_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add ``segment`` by running k-means on the log-transformed, standardised features.

    The features are three small integers, so many customers share a point. Clustering the weighted
    distinct points has the same optimum, and iteration cost stops growing with the customer count.
    ``customers`` is read several times.
    """
    log_features = [log1p(column) for column in FEATURE_COLUMNS]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    vector = array_to_vector(array(*scaled))
    points = checkpoint(customers.groupBy(*FEATURE_COLUMNS).count()).withColumn(
        "features", vector
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=50,
        tol=0.01,
    )
    return (
        kmeans.fit(points)
        .transform(customers.withColumn("features", vector))
        .drop("features")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features and segment, numbered 0 to 4."""
    features = compute_customer_features(read_table(spark, data_dir, "order_archive"))
    return assign_segments(checkpoint(features))
