SELECT message_id, order_id, line_no::INT AS line_no, item.has_id, item.id AS item_id,
       item.name AS item_name, item.price
FROM (
    SELECT message_id, order_id, generate_subscripts(order_items, 1) AS line_no,
           unnest(order_items) AS item
    FROM @include(orders/typed_messages)
)
