WITH archived AS (
    SELECT message_id, publish_time, order_id, order_currency, len(order_items) AS items
    FROM order_archive
    UNION
    SELECT message_id, publish_time, order_id, order_currency, len(order_items)
    FROM @include(orders/typed_messages)
    WHERE well_formed AND message_id NOT IN (SELECT message_id FROM order_archive)
)
SELECT (publish_time AT TIME ZONE 'UTC')::DATE AS publish_day, count(*) AS messages,
       count(DISTINCT order_id) AS order_ids, coalesce(sum(items), 0)::BIGINT AS item_count,
       count(*) - count(order_currency) AS without_currency
FROM archived
GROUP BY ALL
