WITH lags AS (
    SELECT publish_day, try_strptime(customer_time, '%Y-%m-%d %H:%M:%S') AS clock,
           CASE WHEN strftime(clock, '%Y-%m-%d %H:%M:%S') = customer_time AND year(clock) > 0
                THEN floor((epoch_us(published) - epoch_us(clock)) / 1000000)::BIGINT END AS lag
    FROM @include(orders/checked_messages)
    WHERE well_formed
)
SELECT publish_day,
       CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'ahead' WHEN lag < 60 THEN 'prompt'
            WHEN lag < 3600 THEN 'minutes' WHEN lag < 86400 THEN 'hours' ELSE 'days' END
           AS lag_class,
       count(*) AS messages, max(lag) AS max_lag_seconds
FROM lags
GROUP BY ALL
