-- The rows of `untyped` with `ids`: the JSON values of `raw_ids` as integers, null if not an id.
SELECT *,
       list_transform(raw_ids, lambda v: CASE
           WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v::VARCHAR AS BIGINT)
           WHEN json_type(v) = 'DOUBLE' AND TRY_CAST(v AS DOUBLE) % 1 = 0
               THEN TRY_CAST(v::VARCHAR AS BIGINT)
           WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '[0-9]+')
               THEN TRY_CAST(v ->> '$' AS BIGINT)
       END) AS ids
FROM untyped
