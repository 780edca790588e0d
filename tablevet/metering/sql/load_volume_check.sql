-- Each table's loads are numbered in their own type, so that one rule can order all three.
WITH loads(part, load_value, load_text, n) AS (
    SELECT 'meter_readings', rank() OVER (ORDER BY load_date NULLS FIRST), load_date::VARCHAR, count(*)
    FROM meter_readings GROUP BY load_date
    UNION ALL
    SELECT 'invoice_feed', rank() OVER (ORDER BY load_day NULLS FIRST), load_day, count(*)
    FROM invoice_feed GROUP BY load_day
    UNION ALL
    SELECT 'meter_snapshots', rank() OVER (ORDER BY snapshot_day NULLS FIRST), snapshot_day::VARCHAR,
        count(*)
    FROM meter_snapshots GROUP BY snapshot_day
),
-- include volumes.sql
SELECT part AS table_name, load_text AS current_load, n AS current_count, trailing_avg, ratio, status,
    CASE WHEN ratio IS NULL THEN 'short_history' WHEN ratio < 0.4 THEN 'low_volume' END AS reason
FROM volumes
WHERE is_newest
