WITH paid AS (SELECT order_id, count(*) AS n FROM @include(jobs/recorded_rows) GROUP BY order_id),
published AS (
    SELECT order_id, count(DISTINCT message_id) AS n
    FROM @include(jobs/typed_updates) GROUP BY order_id
)
SELECT order_id, coalesce(paid.n, 0) AS payment_rows, coalesce(published.n, 0) AS stock_updates,
       CASE WHEN published.n IS NULL THEN 'no_stock_update'
            WHEN paid.n IS NULL THEN 'no_payment'
            ELSE 'counts_differ' END AS status
FROM paid FULL JOIN published USING (order_id)
WHERE order_id IS NOT NULL AND paid.n IS DISTINCT FROM published.n
