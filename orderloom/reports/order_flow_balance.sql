SELECT publish_day, count(*) AS messages, count(*) - count(DISTINCT message_id) AS redeliveries,
       count(reject_reason) AS rejected,
       count(*) FILTER (valid AND order_currency = 'USD') AS usd_rows,
       count(*) FILTER (valid AND order_currency = 'EUR') AS eur_rows,
       count(*) FILTER (valid AND order_currency = 'GBP') AS gbp_rows,
       count(*) FILTER (valid AND NOT routed) AS unrouted,
       count(*) FILTER (valid) AS stock_updates,
       sum(if(valid, len(items_list), 0))::BIGINT AS stock_item_ids
FROM (SELECT *, reject_reason IS NULL AS valid FROM @include(orders/checked_messages))
GROUP BY publish_day
