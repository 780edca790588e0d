WITH scoped AS (SELECT * EXCLUDE (invoice_no, line_no) FROM invoice_feed),
-- include cells.sql
SELECT column_name, count(*) - count(text) AS null_count, count(*) AS row_count,
    (null_count * 100 // row_count) || '%' AS null_pct_label
FROM cells
GROUP BY column_name
