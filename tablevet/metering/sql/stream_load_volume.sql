WITH loads(part, load_value, n) AS (
    SELECT district, load_date, count(*) FROM meter_readings GROUP BY ALL
),
-- include volumes.sql
SELECT part AS district, loads_seen, load_value AS current_load, n AS current_count, trailing_avg,
    ratio, status
FROM volumes
WHERE is_newest
