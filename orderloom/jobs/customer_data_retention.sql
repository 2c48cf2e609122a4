WITH archived AS @include(orders/archive_rows),
active AS (
    SELECT *, true AS active
    FROM (SELECT customer_firstname, customer_lastname FROM @include(jobs/recorded_rows)
          UNION SELECT customer_firstname, customer_lastname FROM @include(orders/checked_messages)
          UNION SELECT customer_firstname, customer_lastname FROM archived
                WHERE published >= '2023-10-01')
    WHERE customer_firstname NOT IN ('', ' ') AND customer_lastname NOT IN ('', ' '))
SELECT message_id, order_id,
       CASE WHEN NOT erased THEN customer_name END AS customer_name,
       CASE WHEN NOT erased THEN customer_ip END AS customer_ip,
       CASE WHEN NOT erased THEN order_address END AS order_address,
       order_currency, cost_total, erased
FROM (SELECT *, published < '2023-10-01' AND active IS NULL AS erased
      FROM archived LEFT JOIN active USING (customer_firstname, customer_lastname))
