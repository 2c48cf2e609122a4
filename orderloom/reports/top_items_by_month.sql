WITH sales AS (
    SELECT month_start, currency, item_id, count(*) AS units,
           count(DISTINCT message_id) AS messages,
           coalesce(sum(round(price * 100)::BIGINT), 0)::BIGINT AS revenue_cents
    FROM @include(reports/order_units)
    WHERE routed
    GROUP BY ALL
)
SELECT month_start, currency,
       (row_number() OVER (PARTITION BY month_start, currency
                           ORDER BY units DESC, revenue_cents DESC, item_id))::INT AS sales_rank,
       item_id, item_name, units, messages, revenue_cents
FROM sales LEFT JOIN stock_levels USING (item_id)
QUALIFY sales_rank <= 20
