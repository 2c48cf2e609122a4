WITH customers AS (
    SELECT currency, customer_firstname, customer_lastname,
           coalesce(sum(cents), 0)::BIGINT AS spent_cents, count(*) AS payments,
           count(DISTINCT customer_ip) AS ips
    FROM @include(jobs/recorded_rows)
    WHERE trim(customer_firstname, ' ') != '' AND trim(customer_lastname, ' ') != ''
    GROUP BY ALL
)
SELECT currency, (row_number() OVER by_spending)::INT AS spend_rank, * EXCLUDE (currency)
FROM customers
WINDOW by_spending AS (PARTITION BY currency
                       ORDER BY spent_cents DESC, customer_firstname, customer_lastname)
QUALIFY spend_rank <= 100
