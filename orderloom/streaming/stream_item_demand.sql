SELECT time_bucket(INTERVAL 6 HOUR, published) - to_hours(earlier) AS window_start, item_id,
       count(*) AS units, count(DISTINCT message_id) AS updates
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM @include(jobs/units_taken))
GROUP BY ALL
HAVING units >= 3
