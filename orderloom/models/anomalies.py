"""Compute order anomaly scores to select orders for manual review.

Each aspect of an order is binned and scored by how rare its bin is relative to the most frequent
one, as in the histogram-based outlier score (Goldstein and Dengel, 2012). Scores are logarithmic,
so their sum ranks an order that is slightly unusual in every aspect similarly to one that is highly
unusual in a single aspect.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    log,
    log2,
    struct,
    when,
)

from orderloom.functions.addresses import classify_address
from orderloom.functions.items import item_count, item_ids, sum_prices
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.operators.routing import currency_route
from orderloom.operators.velocity import ip_velocity
from orderloom.plans.lineage import checkpoint
from orderloom.sources.tables import read_table

ASPECTS = ("basket", "total", "address", "ip")


def bin_orders(orders: DataFrame) -> DataFrame:
    """Bin each aspect of each message into a struct of ``bin`` and its peer group, ``peers``.

    * ``basket``: the unit count and distinct item count.
    * ``total``: the order total, among orders with the same route and a similar unit count.
    * ``address``: the address shape and length.
    * ``ip``: the number of orders and names from the same IP in the past hour.
    """
    units_bin = _log2_bin(item_count())
    distinct_items_bin = _log2_bin(array_size(array_distinct(item_ids())))
    address = col("order_address")
    binned = deduplicate_messages(
        orders.withColumn("amount", sum_prices()),
        "order_id",
        _make_bin(units_bin, distinct_items_bin).alias("basket"),
        _make_bin(
            _log2_bin(col("amount")),
            peers=(currency_route(col("order_currency")), units_bin),
        ).alias("total"),
        _make_bin(classify_address(address), _log2_bin(length(address))).alias(
            "address"
        ),
    )
    ip_bin = _make_bin(
        _log2_bin(col("recent_messages")), _log2_bin(col("recent_names"))
    )
    with_velocity = binned.join(ip_velocity(orders), "message_id", "left")
    return with_velocity.select(*binned.columns, ip_bin.alias("ip"))


def score_orders(binned: DataFrame) -> DataFrame:
    """Replace the bins with per-aspect scores, their sum, and the top contributing aspect.

    ``binned`` is read twice. A double has 2,051 possible bins and a count has 33, so each aspect
    has fewer than 300,000, which bounds the broadcast size.
    """
    histogram = (
        binned.unpivot([], list(ASPECTS), "aspect", "cell")
        .groupBy("aspect", "cell")
        .count()
    )
    max_count = F.max("count").over(Window.partitionBy("aspect", "cell.peers"))
    bin_scores = checkpoint(
        histogram.withColumn("rarity", log(max_count / col("count")))
    )

    scored = binned
    for aspect in ASPECTS:
        score_lookup = bin_scores.where(col("aspect") == aspect).select(
            col("cell").alias(aspect), col("rarity").alias(f"{aspect}_score")
        )
        scored = scored.join(broadcast(score_lookup), aspect)
    scores = {aspect: col(f"{aspect}_score") for aspect in ASPECTS}
    max_score = greatest(*scores.values())
    return scored.select(
        "message_id",
        "order_id",
        *scores.values(),
        sum(scores.values()).alias("anomaly_score"),
        coalesce(
            *(
                when((score == max_score) & (score > 0), name)
                for name, score in scores.items()
            )
        ).alias("main_aspect"),
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score per message: 0 if it is typical in all aspects, higher otherwise."""
    return score_orders(
        checkpoint(bin_orders(read_table(spark, data_dir, "order_archive")))
    )


def _log2_bin(value: Column) -> Column:
    """Return the signed log2 bin: 0 for 0, 1 for (0, 1], 2 for (1, 3], etc. Null stays null."""
    magnitude = ceil(log2(F.abs(value) + 1))
    return when(value < 0, -magnitude).when(value >= 0, magnitude)


def _make_bin(*values: Column, peers: tuple[Column, ...] = ()) -> Column:
    return struct(
        concat_ws("/", *peers).alias("peers"), concat_ws("/", *values).alias("bin")
    )
