WITH scoped AS (FROM meter_readings),
key_columns(name) AS (VALUES ('account_id'), ('meter_code')),
key_groups(n) AS (SELECT 0),
loads(part, load_value, n) AS (SELECT 'load_date', load_date, count(*) FROM scoped GROUP BY ALL),
-- include report.sql
SELECT *, NULL::VARCHAR AS message FROM report
WHERE check_name IN ('check_completeness', 'values_range', 'lud_density')
UNION ALL
SELECT unnest(['find_duplicates', 'find_nulls', 'key_density']), '*', 'error', NULL, 'Error',
    'The table has no column named branch_no'
