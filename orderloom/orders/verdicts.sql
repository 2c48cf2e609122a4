-- The decoded rows of `typed_orders` with the reject reason of the full job, of the payments-only
-- job and of the stock-only job, and the item ids of their stock update.
SELECT *,
       coalesce(broken, CASE
           WHEN 'order_id' NOT IN keys THEN 'missing_order_id'
           WHEN 'order_items' NOT IN keys THEN 'missing_items'
           WHEN 'order_currency' NOT IN keys THEN 'missing_currency'
           WHEN 'customer_ip' NOT IN keys AND routed THEN 'missing_ip'
           WHEN bad_order_id OR bad_item_id THEN 'bad_id' END) AS reject_reason,
       coalesce(broken, CASE
           WHEN 'order_id' NOT IN keys AND routed THEN 'missing_order_id'
           WHEN 'order_currency' NOT IN keys THEN 'missing_currency'
           WHEN 'customer_ip' NOT IN keys AND routed THEN 'missing_ip'
           WHEN bad_order_id THEN 'bad_id' END) AS payments_reason,
       coalesce(broken, CASE
           WHEN 'order_id' NOT IN keys THEN 'missing_order_id'
           WHEN 'order_items' NOT IN keys THEN 'missing_items'
           WHEN bad_order_id OR bad_item_id THEN 'bad_id' END) AS stock_reason,
       list_transform(list_filter(order_items, lambda i: i.has_id), lambda i: i.id) AS items_list
FROM (
    SELECT *,
           CASE WHEN NOT well_formed THEN 'malformed_message'
                WHEN 'customer_name' IN keys AND (customer_name IS NULL OR bad_name) THEN 'bad_name'
                WHEN shape = 'bad' THEN 'bad_address'
                WHEN bad_items THEN 'bad_items' END AS broken
    FROM @include(orders/derived_fields)
)
