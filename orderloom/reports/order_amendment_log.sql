SELECT order_id, (row_number() OVER w)::INT AS version, message_id,
       published AS valid_from, lead(published) OVER w AS valid_to,
       cents AS total_cents, cents - lag(cents) OVER w AS change_cents,
       if(version > 1, order_address IS DISTINCT FROM lag(order_address) OVER w, NULL)
           AS address_changed,
       if(version > 1, order_currency IS DISTINCT FROM lag(order_currency) OVER w, NULL)
           AS currency_changed,
       if(version > 1, order_items IS DISTINCT FROM lag(order_items) OVER w, NULL) AS items_changed
FROM @include(orders/archive_messages)
WHERE order_id IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY published, message_id)
QUALIFY count(*) OVER (PARTITION BY order_id) > 1
