-- order_archive with names, address fields, totals and UTC dates.
WITH typed_orders AS (FROM order_archive)
FROM @include(orders/derived_fields)
