"""Predict the currency of orders where it is missing or invalid.

The model is a decision list (Yarowsky, 1994). Each feature, such as an address token, is scored by
how reliably it predicts one currency in the training data, and an order is classified by its most
reliable feature. The model is a table, so it scales to any number of features and can be inspected.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from orderloom.functions.text import words
from orderloom.functions.times import published_before
from orderloom.models import TRAINING_END
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.plans.skew import HotKeys
from orderloom.sources.tables import read_table

# Pseudocount of wrong predictions per feature, so rare features cannot appear fully reliable.
RELIABILITY_SMOOTHING = 2

_FEATURE_COLUMNS = ("order_address", "customer_ip", "customer_name")


def currency_label() -> Column:
    """Return the order's currency if it is a three-letter uppercase code, otherwise null."""
    currency = col("order_currency")
    return when(currency.rlike(r"\A[A-Z]{3}\z"), currency)


def fit_currency_model(orders: DataFrame) -> DataFrame:
    """Fit a ``currency`` and ``reliability`` per feature (``clue``) on orders with a ``label``."""
    examples = deduplicate_messages(orders, "label", *_FEATURE_COLUMNS).select(
        "label", _explode_features()
    )
    counts = examples.groupBy("clue", "label").count()
    return counts.groupBy("clue").agg(
        max_by("label", struct("count", "label")).alias("currency"),
        (F.max("count") / (F.sum("count") + RELIABILITY_SMOOTHING)).alias(
            "reliability"
        ),
    )


def predict_currency(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``message_id``, ``label`` and ``predicted_currency`` (null only for empty models)."""

    def extract_features(df: DataFrame) -> DataFrame:
        return df.select("message_id", "label", _explode_features())

    features = extract_features(
        deduplicate_messages(orders, "label", *_FEATURE_COLUMNS)
    )
    scored = HotKeys.of(extract_features(orders), "clue").join(
        features, model, "clue", "left"
    )
    prediction = max_by("currency", struct("reliability", "currency"))
    return scored.groupBy("message_id", "label").agg(
        prediction.alias("predicted_currency")
    )


def missing_currency_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict a currency for messages without a valid one or published after training ends."""
    orders = read_table(spark, data_dir, "order_archive").withColumn(
        "label", currency_label()
    )
    is_training = published_before(training_end) & isnotnull("label")
    return predict_currency(
        orders.where(~is_training), fit_currency_model(orders.where(is_training))
    )


def _explode_features() -> Column:
    """Emit one row per feature. The "any order" fallback predicts the most frequent currency."""
    address_tokens = array_distinct(words(upper("order_address")))
    # Address tokens contain no spaces, so they cannot collide with these features.
    other_features = array(
        lit("any order"),
        concat(lit("ip "), "customer_ip"),
        concat(lit("name "), "customer_name"),
    )
    return explode(concat(address_tokens, array_compact(other_features))).alias("clue")
