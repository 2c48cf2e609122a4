SELECT message_id, order_id, raw_total, cost_total FROM @include(orders/archive_rows)
