SELECT order_currency AS currency, order_id,
       order_building_no, order_street_name, order_city, order_state_code, order_zip_code,
       customer_firstname, customer_lastname, customer_ip, raw_total AS cost_total
FROM @include(orders/checked_messages)
WHERE payments_reason IS NULL AND routed
