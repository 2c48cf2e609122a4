WITH orders AS (
    SELECT *, list_sort([i.id FOR i IN order_items IF i.id IS NOT NULL]) AS basket
    FROM (SELECT DISTINCT * FROM order_archive)
    WHERE order_id IS NOT NULL AND customer_name IS NOT NULL AND customer_ip IS NOT NULL
      AND order_currency IS NOT NULL
)
SELECT message_id, order_id, lag(message_id) OVER w AS previous_message_id,
       lag(order_id) OVER w AS previous_order_id,
       (epoch_us(publish_time) - lag(epoch_us(publish_time)) OVER w) // 1000000 AS gap_seconds
FROM orders
WHERE len(basket) > 0
WINDOW w AS (PARTITION BY customer_name, customer_ip, order_currency, basket
             ORDER BY publish_time, message_id)
QUALIFY previous_order_id != order_id
    AND epoch_us(publish_time) - lag(epoch_us(publish_time)) OVER w <= 600000000
