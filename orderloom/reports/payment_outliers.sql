WITH ranked AS (
    SELECT currency, order_id, cents,
           row_number() OVER (PARTITION BY currency ORDER BY cents) AS place,
           count(*) OVER (PARTITION BY currency) AS n
    FROM @include(jobs/recorded_rows)
    WHERE cents IS NOT NULL
),
quartiles AS (
    SELECT currency, min(cents) FILTER (place = ceil(n / 4)) AS q1_cents,
           min(cents) FILTER (place = ceil(3 * n / 4)) AS q3_cents
    FROM ranked GROUP BY currency
)
SELECT currency, order_id, cents AS total_cents, q1_cents, q3_cents,
       if(cents < 0, 'negative', 'high') AS finding
FROM ranked JOIN quartiles USING (currency)
WHERE cents < 0 OR cents > q3_cents + 3 * (q3_cents - q1_cents)
