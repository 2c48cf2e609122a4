-- order_messages with typed fields, and the facts that validation needs.
WITH messages AS (FROM order_messages),
fields AS (
    SELECT message_id, publish_time, ordering_key, keys,
           vals[list_position(keys, 'order_id')] AS id,
           vals[list_position(keys, 'customer_name')] AS name,
           vals[list_position(keys, 'customer_ip')] AS ip,
           vals[list_position(keys, 'customer_time')] AS clock,
           vals[list_position(keys, 'order_address')] AS address,
           vals[list_position(keys, 'order_currency')] AS currency,
           vals[list_position(keys, 'order_items')] AS items,
           vals[list_position(keys, 'cost_shipping')] AS shipping,
           vals[list_position(keys, 'cost_tax')] AS tax
    FROM @include(orders/json_objects)
),
lines AS (
    SELECT *,
           CASE WHEN json_type(items) = 'ARRAY' THEN list_transform(
               list_transform(json_extract(items, '$[*]'), lambda e: {
                   'is_object': json_type(e) = 'OBJECT',
                   'keys': list_reverse(json_keys(e)),
                   'vals': list_reverse(json_extract(e, '$.*'))}),
               lambda o: {
                   'is_object': o.is_object,
                   'id': o.vals[list_position(o.keys, 'id')],
                   'name': o.vals[list_position(o.keys, 'name')],
                   'price': o.vals[list_position(o.keys, 'price')]})
           END AS lines
    FROM fields
),
untyped AS (SELECT *, list_prepend(id, list_transform(lines, lambda l: l.id)) AS raw_ids FROM lines)
SELECT message_id, publish_time, ordering_key, keys,
       keys IS NOT NULL AS well_formed,
       ids[1] AS order_id,
       CASE WHEN json_type(name) = 'VARCHAR' THEN name ->> '$' END AS customer_name,
       CASE WHEN json_type(ip) = 'VARCHAR' THEN ip ->> '$' END AS customer_ip,
       CASE WHEN json_type(clock) = 'VARCHAR' THEN clock ->> '$' END AS customer_time,
       CASE WHEN json_type(address) = 'VARCHAR' THEN address ->> '$' END AS order_address,
       CASE WHEN json_type(currency) = 'VARCHAR' THEN currency ->> '$' END AS order_currency,
       CASE WHEN json_type(shipping) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN shipping::DOUBLE END AS cost_shipping,
       CASE WHEN json_type(tax) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN tax::DOUBLE END AS cost_tax,
       list_transform(lines, lambda l, n: {
           'id': ids[n + 1],
           'name': CASE WHEN json_type(l.name) = 'VARCHAR' THEN l.name ->> '$' END,
           'price': CASE WHEN json_type(l.price) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN l.price::DOUBLE END,
           'has_id': l.id IS NOT NULL}) AS order_items,
       items IS NOT NULL AND (lines IS NULL OR len(list_filter(lines, lambda l:
           NOT l.is_object OR json_type(l.price) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) > 0)
           AS bad_items,
       json_type(id) != 'NULL' AND ids[1] IS NULL AS bad_order_id,
       len(list_filter(lines, lambda l, n: json_type(l.id) != 'NULL' AND ids[n + 1] IS NULL)) > 0
           AS bad_item_id
FROM @include(orders/typed_ids)
