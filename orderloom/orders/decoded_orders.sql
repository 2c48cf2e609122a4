SELECT message_id, well_formed, order_id, customer_name, customer_ip, customer_time, order_address,
       order_currency, cost_shipping, cost_tax, len(order_items)::INT AS item_count
FROM @include(orders/typed_messages)
