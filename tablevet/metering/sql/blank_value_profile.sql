WITH scoped AS (FROM invoice_feed),
-- include cells.sql,
bare AS (SELECT column_name, trim(text, ' ' || chr(9) || chr(13) || chr(10)) AS text FROM cells)
SELECT column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (text = '') AS blank_count,
    count(*) FILTER (
        strlen(text) = length(text) AND lower(text) IN ('n/a', 'null', 'none', 'nan', 'unknown', '-')
    ) AS placeholder_count,
    (null_count + blank_count + placeholder_count) * 20 > row_count AS over_limit
FROM bare
GROUP BY column_name
