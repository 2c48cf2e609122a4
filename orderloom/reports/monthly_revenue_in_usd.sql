SELECT month_start, order_currency, count(*) AS messages, count(*) - count(rate) AS unconverted,
       sum(cents)::BIGINT AS local_cents, sum(round(cents * rate)::BIGINT)::BIGINT AS usd_cents
FROM (
    SELECT o.*, if(order_currency = 'USD', 1, usd_rate) AS rate
    FROM @include(orders/archive_messages) AS o
    ASOF LEFT JOIN currency_rates ON order_currency = currency AND publish_day >= rate_date
    WHERE order_currency IS NOT NULL
)
GROUP BY ALL
