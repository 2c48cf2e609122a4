WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM (SELECT DISTINCT message_id, item_id FROM @include(reports/order_units))
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b, together / a.baskets AS confidence,
       together * (SELECT count(DISTINCT message_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.message_id = b.message_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING together >= 3
