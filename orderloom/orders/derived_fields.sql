-- The rows of `typed_orders` with names, address fields, totals and UTC dates.
WITH pieces AS (
    SELECT *,
           publish_time AT TIME ZONE 'UTC' AS published,
           string_split(customer_name, ' ') AS names,
           string_split(order_address, ',') AS parts,
           string_split(parts[1], ' ') AS head,
           string_split(parts[3], ' ') AS tail,
           list_reduce(
               list_prepend(0::DOUBLE, list_transform(order_items, lambda i: coalesce(i.price, 0))),
               lambda total, price: total + price) AS raw_total,
           CASE WHEN order_address IS NULL THEN 'bad'
                WHEN len(parts) = 3 AND len(head) > 1 AND len(tail) > 2 THEN 'three_part'
                WHEN len(parts) = 3 THEN 'bad'
                WHEN len(parts) = 2 AND len(head) > 1 THEN 'two_part'
                ELSE 'unrecognised' END AS shape
    FROM typed_orders
)
SELECT * EXCLUDE (names, parts, head, tail),
       published::DATE AS publish_day,
       date_trunc('month', published)::DATE AS month_start,
       coalesce(order_currency IN ('USD', 'EUR', 'GBP'), false) AS routed,
       coalesce(len(names) < 2, false) AS bad_name,
       CASE WHEN names IS NULL THEN ' ' WHEN len(names) > 1 THEN names[1] END AS customer_firstname,
       CASE WHEN names IS NULL THEN ' ' ELSE names[2] END AS customer_lastname,
       CASE shape WHEN 'three_part' THEN head[1] WHEN 'two_part' THEN ' ' END AS order_building_no,
       CASE shape WHEN 'three_part' THEN array_to_string(head[2:], ' ')
                  WHEN 'two_part' THEN head[1] END AS order_street_name,
       CASE shape WHEN 'three_part' THEN parts[2] WHEN 'two_part' THEN ' ' END AS order_city,
       CASE shape WHEN 'three_part' THEN tail[2]
                  WHEN 'two_part' THEN head[2] END AS order_state_code,
       CASE WHEN shape = 'three_part' THEN array_to_string(tail[3:], ' ')
            WHEN shape = 'two_part' AND length(order_address) > 7 THEN left(order_address, 7)
            WHEN shape = 'two_part' THEN left(order_address, 7 - length(order_address))
       END AS order_zip_code,
       printf('%.2f', raw_total)::DOUBLE AS cost_total,
       TRY_CAST(replace(printf('%.2f', raw_total), '.', '') AS BIGINT) AS cents,
       printf('%.2f', raw_total + coalesce(cost_shipping, 0) + coalesce(cost_tax, 0))::DOUBLE
           AS gross_total,
       coalesce(len(order_items), 0)::INT AS item_count
FROM pieces
