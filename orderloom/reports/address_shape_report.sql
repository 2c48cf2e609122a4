SELECT route, shape, count(*) AS messages, count(DISTINCT order_address) AS addresses,
       count(*) / sum(count(*)) OVER (PARTITION BY route) AS share
FROM (SELECT *, if(routed, order_currency, 'unrouted') AS route FROM @include(orders/archive_rows))
GROUP BY route, shape
