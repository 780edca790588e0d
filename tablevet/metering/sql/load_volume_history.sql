WITH loads(part, load_value, n) AS (
    SELECT district, load_date, count(*) FROM meter_readings GROUP BY ALL
),
-- include volumes.sql
SELECT part AS district, load_value AS load_date, n AS row_count, trailing_avg, ratio, status
FROM volumes
