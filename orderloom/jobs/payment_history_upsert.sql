WITH versions AS (
    SELECT order_id, order_currency AS currency, cost_total, publish_time, message_id
    FROM @include(orders/checked_messages)
    WHERE reject_reason IS NULL AND routed
    UNION ALL BY NAME
    SELECT order_id, currency, cost_total FROM @include(jobs/recorded_rows)
)
SELECT order_id, currency, cost_total, message_id,
       CASE count(message_id) OVER same_order
           WHEN 0 THEN 'kept'
           WHEN count(*) OVER same_order THEN 'inserted'
           ELSE 'updated' END AS status
FROM versions
WHERE order_id IS NOT NULL
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (same_order ORDER BY publish_time DESC NULLS LAST, message_id DESC,
                                               cost_total DESC NULLS LAST, currency) = 1
