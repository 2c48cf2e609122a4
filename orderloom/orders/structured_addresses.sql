SELECT message_id, shape,
       order_building_no, order_street_name, order_city, order_state_code, order_zip_code
FROM @include(orders/archive_rows)
