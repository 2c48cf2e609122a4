SELECT message_id, json_object('order_id', order_id, 'items_list', ids)::VARCHAR AS payload,
       len(ids)::INT AS item_count
FROM (SELECT *, coalesce([i.id FOR i IN order_items IF i.id IS NOT NULL], []) AS ids
      FROM order_archive)
