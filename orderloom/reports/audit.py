"""Audit reports on the recorded payment histories."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from orderloom.functions.money import to_cents
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.operators.quantiles import with_currency_quantiles
from orderloom.operators.stock import decode_valid_updates
from orderloom.plans.lineage import checkpoint
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.schemas import ROUTED_CURRENCIES
from orderloom.sources.tables import read_payments, read_table

REPORTED_PERCENTILES = (1, 25, 50, 75, 90, 95, 99)


def payment_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment and stock update counts differ, e.g. after a failed job."""
    updates = decode_valid_updates(
        repartition_if_needed(read_table(spark, data_dir, "stock_messages"))
    )
    stock_updates = deduplicate_messages(updates, "order_id").select(
        "order_id", lit(False).alias("paid")
    )
    payments = read_payments(spark, data_dir).select(
        "order_id", lit(True).alias("paid")
    )
    counts = (
        payments.unionByName(stock_updates)
        .where(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            count_if("paid").alias("payment_rows"),
            count_if(~col("paid")).alias("stock_updates"),
        )
    )
    status = (
        when(col("stock_updates") == 0, "no_stock_update")
        .when(col("payment_rows") == 0, "no_payment")
        .otherwise("counts_differ")
    )
    return counts.where("payment_rows != stock_updates").withColumn("status", status)


def payment_history_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders recorded with conflicting currencies, totals or addresses."""
    payments = (
        read_payments(spark, data_dir)
        .where(isnotnull("order_id"))
        .withColumn("cents", to_cents(col("cost_total")))
    )
    observed_currencies = (
        when(bool_or(col("currency") == code), code)
        for code in sorted(ROUTED_CURRENCIES)
    )
    orders = payments.groupBy("order_id").agg(
        count("*").alias("payment_rows"),
        concat_ws(",", *observed_currencies).alias("currencies"),
        count_distinct("cents").alias("totals"),
        count_distinct("order_address").alias("addresses"),
        F.min("cents").alias("min_cents"),
        F.max("cents").alias("max_cents"),
    )
    return orders.where("contains(currencies, ',') OR totals > 1 OR addresses > 1")


def payment_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: int = 3
) -> DataFrame:
    """Find payments that are negative or exceed their currency's ``Q3 + iqr_multiplier * IQR``."""
    payments = (
        read_payments(spark, data_dir)
        .select(
            "currency", "order_id", to_cents(col("cost_total")).alias("total_cents")
        )
        .where(isnotnull("total_cents"))
    )
    quartiles = {"q1_cents": Fraction(1, 4), "q3_cents": Fraction(3, 4)}
    cents = col("total_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    finding = when(cents < 0, "negative").when(
        cents > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    return (
        with_currency_quantiles(payments, "total_cents", quartiles)
        .select(*payments.columns, *quartiles, finding.alias("finding"))
        .where(isnotnull("finding"))
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment total percentiles per currency in one pass (rank error of 1 in 10,000)."""
    probabilities = [pct / 100 for pct in REPORTED_PERCENTILES]
    estimates = (
        read_payments(spark, data_dir)
        .where(isnotnull("cost_total"))
        .groupBy("currency")
        .agg(
            lit(list(REPORTED_PERCENTILES)).alias("pct"),
            count("*").alias("payments"),
            percentile_approx("cost_total", probabilities, 10_000).alias(
                "total_estimate"
            ),
        )
    )
    exploded = estimates.select(
        "currency", "payments", inline(arrays_zip("pct", "total_estimate"))
    )
    return exploded.select("currency", "pct", "payments", "total_estimate")


def payment_audit_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: Fraction = Fraction(1, 100),
    seed: int = 0,
) -> DataFrame:
    """Sample ``fraction`` of each currency's orders, rounded up; deterministic for a ``seed``.

    The orders with the lowest seeded hashes are selected. The hash is a bijection on 64-bit ids,
    so there are no collisions and the sample size is exact.
    """
    orders = checkpoint(
        read_payments(spark, data_dir)
        .where(isnotnull("order_id"))
        .groupBy("currency", "order_id")
        .agg(count("*").alias("payment_rows"))
    )
    hashed_orders = orders.withColumn(
        "ticket", xxhash64(lit(seed), "currency", "order_id")
    )
    return (
        with_currency_quantiles(
            hashed_orders, "ticket", {"last_winner": fraction}, band_bits=48
        )
        .where("ticket <= last_winner")
        .select("currency", "order_id", "population", "payment_rows")
    )
