WITH typed_orders AS (
    SELECT message_id, publish_time, well_formed, order_id, order_currency, order_items,
           cost_shipping, cost_tax, bad_items, bad_order_id, bad_item_id,
           reject_reason AS first_reason,
           [k FOR k IN m.keys IF k != 'customer_name' OR m.customer_name IS NOT NULL] AS keys,
           if(bad_name, m.customer_name || ' ', m.customer_name) AS customer_name,
           if(shape = 'bad', '', m.order_address) AS order_address
    FROM @include(orders/checked_messages) AS m
    WHERE reject_reason IN ('bad_name', 'bad_address')
),
replayed AS @include(orders/verdicts)
SELECT message_id, first_reason, reject_reason, order_id, order_currency, customer_firstname,
       customer_lastname, cost_total
FROM replayed WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT message_id, first_reason, reject_reason FROM replayed WHERE reject_reason IS NOT NULL
