SELECT order_id, count(*) AS payment_rows,
       string_agg(DISTINCT currency, ',' ORDER BY currency) AS currencies,
       count(DISTINCT cents) AS totals, count(DISTINCT order_address) AS addresses,
       min(cents) AS min_cents, max(cents) AS max_cents
FROM @include(jobs/recorded_rows)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT currency) > 1 OR totals > 1 OR addresses > 1
