SELECT column_name, min(x) AS min_value, max(x) AS max_value, avg(x) AS avg_value
FROM (
    UNPIVOT (
        SELECT COLUMNS(['reading_id', 'usage_kwh', 'signal_pct', 'charge', 'retries'])::DOUBLE
        FROM meter_readings
    )
    ON COLUMNS(*) INTO NAME column_name VALUE x
)
GROUP BY column_name
