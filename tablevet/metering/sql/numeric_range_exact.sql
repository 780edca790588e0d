SELECT column_name, count(*) AS value_count, min(x)::VARCHAR AS min_text, max(x)::VARCHAR AS max_text,
    avg(x::DOUBLE) AS avg_value
FROM (
    UNPIVOT (
        SELECT COLUMNS(['account_id', 'phases', 'battery_mv', 'pulse_total', 'sim_serial'])::HUGEINT
        FROM meter_snapshots
    )
    ON COLUMNS(*) INTO NAME column_name VALUE x
)
GROUP BY column_name
