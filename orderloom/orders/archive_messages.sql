-- Like archive_rows, but each message once.
WITH typed_orders AS (SELECT DISTINCT * FROM order_archive)
FROM @include(orders/derived_fields)
