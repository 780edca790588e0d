WITH scoped AS (FROM invoice_feed),
key_columns(name) AS (VALUES ('invoice_no'), ('line_no')),
key_groups(n) AS (SELECT count(*) FROM scoped GROUP BY invoice_no, line_no),
loads(part, load_value, n) AS (SELECT 'load_day', load_day, count(*) FROM scoped GROUP BY ALL),
-- include report.sql
FROM report
