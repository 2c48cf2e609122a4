-- The rows of all outputs of the full job, with both totals.
WITH checked AS @include(orders/checked_messages)
SELECT order_currency AS target, order_id,
       order_building_no, order_street_name, order_city, order_state_code, order_zip_code,
       customer_firstname, customer_lastname, customer_ip, cost_total, raw_total
FROM checked WHERE reject_reason IS NULL AND routed
UNION ALL BY NAME
SELECT 'stock' AS target, order_id, to_json(items_list)::VARCHAR AS items
FROM checked WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT 'rejects' AS target, message_id, reject_reason FROM checked WHERE reject_reason IS NOT NULL
