SELECT order_currency AS currency, order_id,
       order_building_no, order_street_name, order_city, order_state_code, order_zip_code,
       customer_firstname, customer_lastname, customer_ip, cost_total
FROM @include(orders/archive_rows)
ANTI JOIN (SELECT order_id FROM @include(jobs/recorded_rows)) USING (order_id)
WHERE NOT bad_name AND shape != 'bad' AND routed AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY publish_time DESC, message_id DESC) = 1
