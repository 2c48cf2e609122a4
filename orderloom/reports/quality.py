"""Data quality reports on incoming messages and their processing outcomes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    posexplode,
    translate,
    trim,
    when,
)

from orderloom.functions.addresses import classify_address
from orderloom.functions.json_values import as_list, type_name
from orderloom.functions.times import utc_day
from orderloom.operators.decoding import decode_orders
from orderloom.operators.deliveries import deduplicate_messages
from orderloom.operators.enrichment import with_total_cents
from orderloom.operators.payloads import parse_payloads
from orderloom.operators.routing import UNROUTED, currency_route
from orderloom.operators.stock import extract_item_ids
from orderloom.operators.validation import accepted, validate_orders
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.schemas import ROUTED_CURRENCIES
from orderloom.sources.tables import read_table

_JSON_OBJECT_TYPE = "map<string, variant>"


def order_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily control totals of rejected and published (routed or unrouted) messages."""
    messages = repartition_if_needed(read_table(spark, data_dir, "order_messages"))
    orders = extract_item_ids(validate_orders(decode_orders(messages)))
    is_valid = isnull("reject_reason")
    outcomes = orders.select(
        "message_id",
        utc_day().alias("publish_day"),
        when(is_valid, currency_route(col("order_currency"))).alias("route"),
        when(is_valid, array_size("items_list")).otherwise(0).alias("item_ids"),
    )
    route = col("route")
    return outcomes.groupBy("publish_day").agg(
        count("*").alias("messages"),
        (count("*") - count_distinct("message_id")).alias("redeliveries"),
        count_if(route.isNull()).alias("rejected"),
        *(
            count_if(route == code).alias(f"{code.lower()}_rows")
            for code in ROUTED_CURRENCIES
        ),
        count_if(route == UNROUTED).alias("unrouted"),
        count(route).alias("stock_updates"),
        F.sum("item_ids").alias("stock_item_ids"),
    )


def unrouted_currency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid orders that consume stock but reach no payment history, by raw currency.

    ``likely_currency`` is the routed currency that matches after trimming and uppercasing, if any.
    """
    orders = decode_orders(
        repartition_if_needed(read_table(spark, data_dir, "order_messages"))
    )
    unrouted_orders = orders.where(currency_route(col("order_currency")) == UNROUTED)
    valid_orders = with_total_cents(accepted(validate_orders(unrouted_orders)))
    normalized = translate(trim("order_currency"), ascii_lowercase, ascii_uppercase)
    likely_currency = when(normalized.isin(*ROUTED_CURRENCIES), normalized).alias(
        "likely_currency"
    )
    return (
        deduplicate_messages(valid_orders, "order_currency", "publish_time", "cents")
        .groupBy("order_currency", likely_currency)
        .agg(
            count("*").alias("messages"),
            F.sum("cents").alias("total_cents"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order and item keys by JSON type, with counts and first and last seen times."""
    parsed = parse_payloads(
        repartition_if_needed(read_table(spark, data_dir, "order_messages")),
        _JSON_OBJECT_TYPE,
    )
    items = coalesce(
        as_list(col("document")["order_items"], _JSON_OBJECT_TYPE), array()
    )
    objects = parsed.select(
        "publish_time",
        posexplode(concat(array("document"), items)).alias("number", "object"),
    )
    entries = objects.select(
        "publish_time",
        when(col("number") == 0, "order").otherwise("item").alias("scope"),
        explode("object").alias("key_name", "value"),
    )
    return entries.groupBy(
        "scope", "key_name", type_name(col("value")).alias("json_type")
    ).agg(
        count("*").alias("occurrences"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def address_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of structured, fallback, empty and unparseable addresses per route."""
    classified = read_table(spark, data_dir, "order_archive").select(
        currency_route(col("order_currency")).alias("route"),
        classify_address(col("order_address")).alias("shape"),
        "order_address",
    )
    counts = classified.groupBy("route", "shape").agg(
        count("*").alias("messages"), count_distinct("order_address").alias("addresses")
    )
    route_total = F.sum("messages").over(Window.partitionBy("route"))
    return counts.withColumn("share", col("messages") / route_total)
