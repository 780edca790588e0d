SELECT account_id, meter_code, reading_date, count(*) AS row_count, min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen
FROM meter_readings
GROUP BY ALL
HAVING count(*) > 1
