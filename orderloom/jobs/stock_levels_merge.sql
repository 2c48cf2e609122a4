SELECT coalesce(l.item_id, t.item_id) AS item_id, l.item_id IS NOT NULL AS listed,
       coalesce(units, 0) AS units_taken, l.on_hand - coalesce(units, 0) AS on_hand, last_update
FROM stock_levels AS l
FULL JOIN (SELECT item_id, count(*) AS units, max(published) AS last_update
           FROM @include(jobs/units_taken)
           GROUP BY item_id) AS t ON l.item_id = t.item_id
