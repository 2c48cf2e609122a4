WITH messages AS (FROM order_messages),
orders AS @include(orders/json_objects),
items AS (
    SELECT publish_time, unnest(json_extract(vals[list_position(keys, 'order_items')], '$[*]')) AS e
    FROM orders
),
objects AS (
    SELECT 'order' AS scope, publish_time, keys, vals FROM orders
    UNION ALL
    SELECT 'item', publish_time, list_reverse(json_keys(e)), list_reverse(json_extract(e, '$.*'))
    FROM items WHERE json_type(e) = 'OBJECT'
)
SELECT scope, key_name,
       CASE json_type(vals[list_position(keys, key_name)])
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS occurrences,
       min(publish_time) AT TIME ZONE 'UTC' AS first_seen,
       max(publish_time) AT TIME ZONE 'UTC' AS last_seen
FROM (SELECT *, unnest(list_distinct(keys)) AS key_name FROM objects)
GROUP BY ALL
