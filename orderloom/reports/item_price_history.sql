WITH days AS (
    SELECT item_id, currency, publish_day, price
    FROM @include(reports/order_units)
    WHERE routed AND price > 0
    GROUP BY item_id, currency, publish_day, price
    QUALIFY row_number() OVER (PARTITION BY item_id, currency, publish_day
                               ORDER BY count(*) DESC, price) = 1
),
runs AS (
    SELECT item_id, currency, price, min(publish_day) AS valid_from, count(*) AS selling_days
    FROM (SELECT *, row_number() OVER (PARTITION BY item_id, currency ORDER BY publish_day)
                  - row_number() OVER (PARTITION BY item_id, currency, price ORDER BY publish_day)
                    AS run
          FROM days)
    GROUP BY item_id, currency, price, run
)
SELECT item_id, currency, valid_from,
       lead(valid_from) OVER (PARTITION BY item_id, currency ORDER BY valid_from) AS valid_to,
       price, selling_days
FROM runs
