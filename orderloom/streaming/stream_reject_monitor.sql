SELECT publish_day, ordering_key, reject_reason, count(*) AS rejected, messages,
       count(*) / messages AS reject_share, min(message_id) AS example_message_id
FROM (SELECT *, count(*) OVER (PARTITION BY publish_day, ordering_key) AS messages
      FROM @include(orders/checked_messages))
WHERE reject_reason IS NOT NULL
GROUP BY publish_day, ordering_key, reject_reason, messages
