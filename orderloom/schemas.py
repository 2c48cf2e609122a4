"""Schemas of all stored tables, and the currencies that have a payment history."""

ROUTED_CURRENCIES = ("USD", "EUR", "GBP")

# The default name of each currency's payment history.
HISTORY_NAMES = {
    "USD": "usd_order_payment_history",
    "EUR": "eur_order_payment_history",
    "GBP": "gbp_order_payment_history",
}

# The fields of an order message.
ORDER_FIELDS = (
    "order_id",
    "customer_name",
    "customer_ip",
    "customer_time",
    "order_address",
    "order_currency",
    "order_items",
    "cost_shipping",
    "cost_tax",
)

# The fields of a structured address.
ADDRESS_FIELDS = (
    "order_building_no",
    "order_street_name",
    "order_city",
    "order_state_code",
    "order_zip_code",
)

# The columns of a payment history.
PAYMENT_COLUMNS = (
    "order_id",
    "order_address",
    "customer_firstname",
    "customer_lastname",
    "customer_ip",
    "cost_total",
)

# Messages are ordered by broker timestamp, with the message id as a tiebreaker.
MESSAGE_SORT_KEYS = ("publish_time", "message_id")

MESSAGE_COLUMNS = ("message_id", "publish_time", "ordering_key", "payload")

# ordering_key is read as null from files that lack the column, such as the stock feed.
MESSAGE_SCHEMA = (
    "message_id BIGINT, publish_time TIMESTAMP, ordering_key STRING, payload BINARY"
)

REJECT_COLUMNS = (*MESSAGE_COLUMNS, "reject_reason")

REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reject_reason STRING"

ARCHIVED_ORDER_SCHEMA = """
    message_id BIGINT, publish_time TIMESTAMP, order_id BIGINT, customer_name STRING,
    customer_ip STRING, customer_time STRING, order_address STRING, order_currency STRING,
    order_items ARRAY<STRUCT<id: BIGINT, name: STRING, price: DOUBLE>>,
    cost_shipping DOUBLE, cost_tax DOUBLE"""

PAYMENT_SCHEMA = """
    order_id BIGINT,
    order_address ARRAY<STRUCT<
        order_building_no: STRING, order_street_name: STRING, order_city: STRING,
        order_state_code: STRING, order_zip_code: STRING>>,
    customer_firstname STRING, customer_lastname STRING, customer_ip STRING, cost_total DOUBLE"""

# The tables in a data directory. Each is a Parquet file or directory named ``<name>.parquet``.
TABLE_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "order_archive": ARCHIVED_ORDER_SCHEMA,
    "usd_payments": PAYMENT_SCHEMA,
    "eur_payments": PAYMENT_SCHEMA,
    "gbp_payments": PAYMENT_SCHEMA,
    "stock_messages": MESSAGE_SCHEMA,
    "stock_levels": "item_id BIGINT, item_name STRING, list_price DOUBLE, on_hand BIGINT",
    "currency_rates": "rate_date DATE, currency STRING, usd_rate DOUBLE",
}
