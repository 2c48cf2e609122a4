SELECT * EXCLUDE (raw_total) REPLACE (
           raw_total AS cost_total,
           if(target IN ('stock', 'rejects'), target, 'shop.billing.pay_' || lower(target)) AS target)
FROM @include(jobs/output_rows)
