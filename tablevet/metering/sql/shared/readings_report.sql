key_columns(name) AS (VALUES ('account_id'), ('meter_code'), ('reading_date')),
key_groups(n) AS (SELECT count(*) FROM scoped GROUP BY account_id, meter_code, reading_date),
loads(part, load_value, n) AS (SELECT 'load_date', load_date, count(*) FROM scoped GROUP BY ALL),
-- include report.sql
