WITH orders AS @include(orders/archive_messages),
customers AS (
    SELECT order_currency AS currency, customer_name, count(*) AS messages,
           sum(cents)::BIGINT AS spent_cents,
           ((SELECT max(publish_day) FROM orders) - max(publish_day))::INT AS days_idle
    FROM orders
    WHERE routed AND customer_name IS NOT NULL
    GROUP BY order_currency, customer_name
)
SELECT *, (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY spent_cents) - 1)
               // count(*) OVER (PARTITION BY currency))::INT AS spend_quintile
FROM customers
