WITH recorded AS @include(jobs/recorded_rows)
SELECT currency, order_id,
       order_building_no, order_street_name, order_city, order_state_code, order_zip_code,
       customer_firstname, customer_lastname, customer_ip, cost_total, copies
FROM (SELECT *, count(*) AS copies FROM recorded WHERE order_id IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT *, 1 FROM recorded WHERE order_id IS NULL)
