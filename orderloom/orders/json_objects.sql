-- The rows of `messages` with the `keys` and `vals` of their payload, last key first. Both are null
-- unless the payload is one strict JSON object. DuckDB also accepts NaN, Infinity and trailing
-- commas, so these are looked for outside the strings.
SELECT * EXCLUDE (text, document),
       list_reverse(json_keys(document)) AS keys,
       list_reverse(json_extract(document, '$.*')) AS vals
FROM (
    SELECT *,
           CASE WHEN json_valid(text)
                 AND regexp_matches(text, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[\]}]')
                THEN text END AS document
    FROM (SELECT *, try(decode(payload)) AS text FROM messages)
)
