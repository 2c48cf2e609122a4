SELECT order_id,
       order_building_no, order_street_name, order_city, order_state_code, order_zip_code,
       customer_firstname, customer_lastname, customer_ip, cost_total
FROM @include(orders/checked_messages)
WHERE reject_reason IS NULL AND order_currency = 'EUR'
