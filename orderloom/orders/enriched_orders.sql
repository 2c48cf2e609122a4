SELECT message_id, order_id,
       order_building_no, order_street_name, order_city, order_state_code, order_zip_code,
       customer_firstname, customer_lastname, customer_ip, cost_total,
       customer_name, order_currency, item_count, cost_shipping, cost_tax
FROM @include(orders/archive_rows)
WHERE NOT bad_name AND shape != 'bad'
