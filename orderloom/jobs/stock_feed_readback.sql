SELECT message_id, readable, order_id, to_json(items_list)::VARCHAR AS items,
       len(items_list)::INT AS item_count
FROM @include(jobs/typed_updates)
