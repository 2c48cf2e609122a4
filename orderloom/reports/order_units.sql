-- One row per item with an id in order_archive, counting each message once.
SELECT * EXCLUDE (item), item.id AS item_id, item.price
FROM (SELECT message_id, customer_name, order_currency AS currency, routed, publish_day,
             month_start, generate_subscripts(order_items, 1)::INT AS line_no,
             unnest(order_items) AS item
      FROM @include(orders/archive_messages))
WHERE item.id IS NOT NULL
