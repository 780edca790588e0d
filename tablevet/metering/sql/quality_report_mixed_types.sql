WITH scoped AS (SELECT * REPLACE (drift_ppm::DOUBLE AS drift_ppm) FROM meter_snapshots),
key_columns(name) AS (VALUES ('meter_code'), ('snapshot_day')),
key_groups(n) AS (SELECT count(*) FROM scoped GROUP BY meter_code, snapshot_day),
loads(part, load_value, n) AS (
    SELECT 'snapshot_day', snapshot_day, count(*) FROM scoped GROUP BY ALL
),
-- include report.sql
FROM report
