SELECT message_id, order_id, gross_total FROM @include(orders/archive_rows)
