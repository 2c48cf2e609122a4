SELECT order_currency,
       nullif(upper(regexp_extract(
           order_currency, '^ *([Uu][Ss][Dd]|[Ee][Uu][Rr]|[Gg][Bb][Pp]) *$', 1)), '')
           AS likely_currency,
       count(*) AS messages, sum(cents)::BIGINT AS total_cents,
       min(published) AS first_seen, max(published) AS last_seen
FROM (SELECT DISTINCT message_id, order_currency, cents, published
      FROM @include(orders/checked_messages)
      WHERE reject_reason IS NULL AND NOT routed)
GROUP BY order_currency
