SELECT month_start, order_currency AS currency, count(*) AS messages,
       sum(cents)::BIGINT AS recorded_cents,
       sum(round(gross_total * 100)::BIGINT)::BIGINT AS intended_cents,
       intended_cents - recorded_cents AS missing_cents,
       count(*) FILTER (gross_total != cost_total) AS affected
FROM @include(orders/archive_messages)
WHERE routed
GROUP BY month_start, order_currency
