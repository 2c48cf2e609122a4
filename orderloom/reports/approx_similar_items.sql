WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM (SELECT DISTINCT customer_name, item_id FROM @include(reports/order_units))
    WHERE customer_name IS NOT NULL
    QUALIFY buyers >= 5
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared_buyers,
       shared_buyers / (a.buyers + b.buyers - shared_buyers) AS similarity
FROM members AS a JOIN members AS b ON a.customer_name = b.customer_name AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers
HAVING 5 * shared_buyers >= 2 * (a.buyers + b.buyers - shared_buyers)
