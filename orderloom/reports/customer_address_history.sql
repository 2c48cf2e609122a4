WITH orders AS (
    SELECT customer_name, published, message_id,
           struct_pack(order_building_no, order_street_name, order_city, order_state_code,
                       order_zip_code) AS address
    FROM @include(orders/archive_messages)
    WHERE customer_name IS NOT NULL AND shape = 'three_part'
),
runs AS (
    SELECT customer_name, address, min(place) AS start, min(published) AS valid_from,
           count(*) AS messages
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY customer_name
                                    ORDER BY published, message_id) AS place,
                 row_number() OVER (PARTITION BY customer_name, address
                                    ORDER BY published, message_id) AS place_at_address
          FROM orders)
    GROUP BY customer_name, address, place - place_at_address
)
SELECT customer_name, (row_number() OVER w)::INT AS version, address.*, valid_from,
       lead(valid_from) OVER w AS valid_to, messages
FROM runs
WINDOW w AS (PARTITION BY customer_name ORDER BY start)
