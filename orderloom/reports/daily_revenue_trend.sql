WITH latest AS (
    FROM @include(orders/archive_rows)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY published DESC, message_id DESC) = 1
),
calendar AS (
    SELECT order_currency,
           unnest(generate_series(min(publish_day), max(publish_day), INTERVAL 1 DAY))::DATE
               AS publish_day
    FROM latest WHERE routed GROUP BY order_currency
),
days AS (
    SELECT order_currency AS currency, publish_day, count(order_id) AS order_count,
           coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM calendar LEFT JOIN latest USING (order_currency, publish_day)
    GROUP BY ALL
)
SELECT *, (sum(revenue_cents) OVER (in_order ROWS 6 PRECEDING))::BIGINT AS week_cents,
       (sum(revenue_cents) OVER in_order)::BIGINT AS running_cents
FROM days
WINDOW in_order AS (PARTITION BY currency ORDER BY publish_day)
