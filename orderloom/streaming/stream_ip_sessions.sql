WITH marked AS (
    SELECT *, published > lag(published) OVER (PARTITION BY customer_ip ORDER BY published)
                          + INTERVAL 30 MINUTE AS is_new
    FROM @include(orders/archive_messages)
    WHERE customer_ip != ''
)
SELECT customer_ip, min(published) AS first_time, max(published) AS last_time,
       count(*) AS messages, sum(item_count)::BIGINT AS item_count
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_ip ORDER BY published) AS visit
      FROM marked)
GROUP BY customer_ip, visit
