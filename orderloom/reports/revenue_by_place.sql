SELECT ['city', 'state', 'currency'][1 + grouping(state) + grouping(city)] AS level,
       currency, state, city, count(*) AS payments, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM (SELECT *, nullif(trim(order_state_code, ' '), '') AS state,
             nullif(trim(order_city, ' '), '') AS city
      FROM @include(jobs/recorded_rows))
GROUP BY currency, ROLLUP (state, city)
