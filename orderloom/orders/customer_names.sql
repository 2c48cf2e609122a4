SELECT message_id, customer_firstname, customer_lastname, bad_name
FROM @include(orders/archive_rows)
