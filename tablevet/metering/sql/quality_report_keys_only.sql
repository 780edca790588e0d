WITH scoped AS (FROM account_meters),
key_columns(name) AS (VALUES ('account_id'), ('meter_code')),
key_groups(n) AS (SELECT count(*) FROM scoped GROUP BY account_id, meter_code),
loads(part, load_value, n) AS (SELECT '', 0, 0 WHERE false),
-- include report.sql
SELECT *, NULL::VARCHAR AS message FROM report
UNION ALL
VALUES ('check_completeness', '*', 'none', NULL, 'Skipped', 'Every column is a key column'),
    ('values_range', '*', 'none', NULL, 'Passed', NULL)
