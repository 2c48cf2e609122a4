SELECT order_id, json_object('order_id', order_id, 'items_list', items_list)::VARCHAR AS payload
FROM @include(orders/checked_messages)
WHERE stock_reason IS NULL
