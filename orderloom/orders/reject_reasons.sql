SELECT message_id, reject_reason FROM @include(orders/checked_messages)
