WITH scoped AS (SELECT * EXCLUDE (invoice_no, line_no) FROM invoice_feed),
-- include cells.sql,
-- include numeric_text.sql
SELECT column_name, count(*) AS value_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS avg_value
FROM (SELECT *, TRY_CAST(text AS DOUBLE) AS x FROM cells WHERE text IS NOT NULL), is_numeric_text
GROUP BY column_name
HAVING bool_and(regexp_full_match(text, pattern) AND coalesce(isfinite(x), false))
