"""Process JSON orders on Spark into payment histories, a stock feed and reports."""

from orderloom.jobs.order_job import OrderJob
from orderloom.operators.decoding import decode_orders
from orderloom.operators.enrichment import (
    enrich_orders,
    split_names,
    structure_addresses,
    total_orders,
)
from orderloom.operators.routing import filter_currency, route_payments, select_payments
from orderloom.operators.stock import (
    decode_stock_updates,
    encode_stock_updates,
    extract_item_ids,
    select_items,
)
from orderloom.operators.validation import accepted, rejected, validate_orders
from orderloom.session import build_session
from orderloom.sources.messages import read_messages, read_stock_updates

__all__ = [
    "OrderJob",
    "accepted",
    "build_session",
    "decode_orders",
    "decode_stock_updates",
    "encode_stock_updates",
    "enrich_orders",
    "extract_item_ids",
    "filter_currency",
    "read_messages",
    "read_stock_updates",
    "rejected",
    "route_payments",
    "select_items",
    "select_payments",
    "split_names",
    "structure_addresses",
    "total_orders",
    "validate_orders",
]
