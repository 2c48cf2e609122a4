SELECT message_id, line_no, u.item_id, price, list_price,
       CASE WHEN l.item_id IS NULL THEN 'unlisted'
            WHEN price IS NULL THEN 'no_price'
            WHEN list_price > 0 AND price > 2 * list_price THEN 'too_high'
            WHEN list_price > 0 AND price < list_price / 2 THEN 'too_low' END AS finding
FROM @include(reports/order_units) AS u
LEFT JOIN stock_levels AS l ON u.item_id = l.item_id
WHERE currency = 'USD' AND finding IS NOT NULL
