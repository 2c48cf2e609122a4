-- One row per unit that the readable stock updates take, counting each message once.
SELECT * FROM (
    SELECT message_id, published, order_id, unnest(items_list) AS item_id
    FROM (SELECT DISTINCT * FROM @include(jobs/typed_updates))
)
WHERE item_id IS NOT NULL
