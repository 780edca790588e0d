WITH periods AS (
    SELECT unnest(['raw', 'hour', 'day']) AS part,
        unnest([ingested_at, date_trunc('hour', ingested_at), ingested_at::DATE::TIMESTAMP])
            AS load_value
    FROM meter_readings
),
loads AS (SELECT *, count(*) AS n FROM periods GROUP BY ALL),
-- include volumes.sql
SELECT part AS grain, loads_seen AS distinct_values, load_value AS current_load, n AS current_count,
    trailing_avg, ratio, status
FROM volumes
WHERE is_newest
