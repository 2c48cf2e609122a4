SELECT date_trunc('hour', published) AS hour_start, order_currency AS currency,
       count(*) AS payments, sum(cents)::BIGINT AS revenue_cents, max(cents) AS max_cents
FROM @include(orders/checked_messages)
WHERE reject_reason IS NULL AND routed
GROUP BY ALL
