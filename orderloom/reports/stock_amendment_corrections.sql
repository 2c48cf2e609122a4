WITH updates AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY published DESC, message_id DESC) > 1
                  AS superseded
    FROM (SELECT DISTINCT * FROM @include(jobs/typed_updates) WHERE order_id IS NOT NULL)
)
SELECT item_id, count(*) FILTER (superseded) AS units_to_return,
       count(DISTINCT order_id) FILTER (superseded) AS order_ids,
       count(*) FILTER (NOT superseded) AS units_due
FROM (SELECT *, unnest(items_list) AS item_id FROM updates)
WHERE item_id IS NOT NULL
GROUP BY item_id
HAVING units_to_return > 0
