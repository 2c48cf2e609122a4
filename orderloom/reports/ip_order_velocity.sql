WITH orders AS (
    SELECT DISTINCT message_id, customer_ip, customer_name, epoch_us(publish_time) AS instant
    FROM order_archive WHERE customer_ip != ''
)
SELECT message_id, customer_ip, count(*) OVER past_hour AS recent_messages,
       count(DISTINCT customer_name) OVER past_hour AS recent_names
FROM orders
WINDOW past_hour AS (PARTITION BY customer_ip ORDER BY instant RANGE 3600000000 PRECEDING)
