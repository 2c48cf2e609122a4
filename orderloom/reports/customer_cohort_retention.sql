WITH visits AS (
    SELECT DISTINCT customer_name, month_start,
           min(month_start) OVER (PARTITION BY customer_name) AS cohort_month
    FROM @include(orders/archive_rows)
    WHERE customer_name IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_name) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_later,
       count(*) AS active, cohort_size, active / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
