-- The three recorded histories, with their currency, first address and total in cents.
SELECT *, unnest(order_address[1]), TRY_CAST(round(cost_total * 100) AS BIGINT) AS cents
FROM (SELECT 'USD' AS currency, * FROM usd_payments
      UNION ALL SELECT 'EUR', * FROM eur_payments
      UNION ALL SELECT 'GBP', * FROM gbp_payments)
