"""Estimate an order's shipping charge from its currency and item count.

The estimate is the median charge for that item count, shrunk towards a linear regression fitted to
all the medians for the currency. Medians are robust to occasional free or mistyped charges, and the
regression covers basket sizes that are rare or absent in the training data.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile,
    rint,
    try_divide,
    when,
)

from orderloom.functions.times import published_before
from orderloom.models import TRAINING_END
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.operators.routing import routed
from orderloom.plans.lineage import checkpoint
from orderloom.sources.tables import read_table

# Weight of the regression estimate, in orders, when blended with a basket size's observed median.
REGRESSION_WEIGHT = 10


def fit_tariff(orders: DataFrame) -> DataFrame:
    """Compute the number of ``orders`` and the ``median`` charge per ``currency`` and ``units``."""
    # Quantize to 0.1% steps to limit the distinct values that the median holds in memory.
    log_cost = rint(log1p(greatest("cost_shipping", lit(0.0))) * 1000)
    return (
        orders.where(F.abs("cost_shipping") < math.inf)
        .groupBy("currency", "units")
        .agg(
            count("*").alias("orders"), expm1(F.median(log_cost) / 1000).alias("median")
        )
    )


def predict_shipping(orders: DataFrame, tariff: DataFrame) -> DataFrame:
    """Add ``predicted_shipping``, which is 0 for currencies missing from the tariff.

    The tariff has one row per routed currency and basket size. A message of n bytes has fewer than
    n items, which bounds the broadcast size.
    """
    fitted = coalesce(col("base") + col("per_unit") * col("units"), "median", "typical")
    order_count = coalesce("orders", lit(0))
    blended = (
        order_count * coalesce("median", lit(0.0)) + REGRESSION_WEIGHT * fitted
    ) / (order_count + REGRESSION_WEIGHT)
    joined = orders.join(
        broadcast(_fit_linear_models(tariff)), "currency", "left"
    ).join(broadcast(tariff), ["currency", "units"], "left")
    predicted = F.round(greatest(blended, lit(0.0)), 2)
    return joined.select(*orders.columns, predicted.alias("predicted_shipping"))


def shipping_cost_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Estimate a charge for routed messages without one or published after training ends."""
    archive = routed(read_table(spark, data_dir, "order_archive"))
    is_training = published_before(training_end) & isnotnull("cost_shipping")
    columns = "currency", "cost_shipping", array_size("order_items.id").alias("units")
    tariff = checkpoint(
        fit_tariff(deduplicate_messages(archive.where(is_training), *columns))
    )
    orders_to_predict = deduplicate_messages(archive.where(~is_training), *columns)
    return predict_shipping(orders_to_predict, tariff).drop("units")


def _fit_linear_models(tariff: DataFrame) -> DataFrame:
    """Fit weighted least squares per currency, downweighting large baskets for their variance.

    ``typical`` is the fallback charge for orders with a missing item list.
    """
    units = col("units").cast("double")
    median = col("median")
    order_count = col("orders")
    weight = order_count / (1 + units) ** 2

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = try_divide(
        mean(units * median) - mean(units) * mean(median),
        mean(units**2) - mean(units) ** 2,
    )
    per_unit = when(count("units") > 1, slope).otherwise(0.0)
    return tariff.groupBy("currency").agg(
        per_unit.alias("per_unit"),
        (mean(median) - per_unit * mean(units)).alias("base"),
        percentile(median, 0.5, order_count).alias("typical"),
    )
