SELECT * EXCLUDE (raw_total) FROM @include(jobs/output_rows)
