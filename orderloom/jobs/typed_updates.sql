-- stock_messages as typed updates; order_id and items_list are null unless a message is readable.
WITH messages AS (FROM stock_messages),
untyped AS (
    SELECT message_id, publish_time AT TIME ZONE 'UTC' AS published,
           vals[list_position(keys, 'items_list')] AS items,
           list_prepend(vals[list_position(keys, 'order_id')], json_extract(items, '$[*]')) AS raw_ids
    FROM @include(orders/json_objects)
)
SELECT message_id, published,
       coalesce(json_type(items) = 'ARRAY', false)
           AND len(list_filter(raw_ids, lambda v, n: json_type(v) != 'NULL' AND ids[n] IS NULL)) = 0
           AS readable,
       CASE WHEN readable THEN ids[1] END AS order_id,
       CASE WHEN readable THEN ids[2:] END AS items_list
FROM @include(orders/typed_ids)
