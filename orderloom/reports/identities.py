"""Entity resolution for names that likely belong to one person, household or fraud ring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderloom.functions.text import is_non_empty
from orderloom.operators.components import connected_components
from orderloom.operators.ordered import top_per_group
from orderloom.operators.similar_text import similar_text_pairs
from orderloom.plans.lineage import checkpoint
from orderloom.plans.skew import HotKeys
from orderloom.sources.tables import read_table


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names used at the same address with an edit distance of at most two."""
    names_at_addresses = (
        read_table(spark, data_dir, "order_archive")
        .where(is_non_empty("customer_name") & is_non_empty("order_address"))
        .select(col("order_address").alias("group"), col("customer_name").alias("text"))
        .distinct()
    )
    return (
        similar_text_pairs(checkpoint(names_at_addresses))
        .groupBy(
            col("text_a").alias("name_a"), col("text_b").alias("name_b"), "distance"
        )
        .agg(count("*").alias("shared_addresses"))
    )


def linked_customer_groups(
    spark: SparkSession, data_dir: str, max_customers: int = 20
) -> DataFrame:
    """Group customers into connected components linked by shared IPs or addresses.

    An IP or address with more than ``max_customers`` customers is assumed to be a gateway or depot
    and creates no links. A group is named after its first member in code point order.
    """
    orders = read_table(spark, data_dir, "order_archive").where(
        is_non_empty("customer_name")
    )
    members = checkpoint(
        connected_components(_build_customer_edges(orders, max_customers))
    )
    groups = members.groupBy("root").agg(
        F.min("vertex").alias("group_name"), count("*").alias("group_size")
    )
    linked = HotKeys.of(members, "root").join(members, groups, "root")
    return (
        orders.select("customer_name")
        .distinct()
        .join(
            linked.withColumnRenamed("vertex", "customer_name"), "customer_name", "left"
        )
        .select(
            "customer_name",
            coalesce("group_name", "customer_name").alias("group_name"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _build_customer_edges(orders: DataFrame, max_customers: int) -> DataFrame:
    """Link the customers of each IP or address to the first by name: a star graph, not a clique."""
    identifiers = (
        orders.unpivot(
            "customer_name", ["customer_ip", "order_address"], "kind", "shared"
        )
        .where(is_non_empty("shared"))
        .distinct()
    )
    # max_customers + 1 rows per identifier suffice to detect a gateway, so no task need emit more.
    identifier_keys = ["kind", "shared"]
    customers = top_per_group(
        identifiers, identifier_keys, ["customer_name"], max_customers + 1, "number"
    )
    identifier_window = Window.partitionBy(*identifier_keys)
    return (
        customers.select(
            F.min("customer_name").over(identifier_window).alias("a"),
            col("customer_name").alias("b"),
            count("*").over(identifier_window).alias("sharers"),
        )
        .where(col("sharers") <= max_customers)
        .drop("sharers")
    )
