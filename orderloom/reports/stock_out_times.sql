SELECT item_id, greatest(on_hand, 0) AS opening_units, message_id, order_id,
       published AS oversold_at, count(*) OVER (PARTITION BY item_id) - opening_units AS units_owed
FROM @include(jobs/units_taken) JOIN stock_levels USING (item_id)
WHERE on_hand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY published, message_id) - 1 = opening_units
