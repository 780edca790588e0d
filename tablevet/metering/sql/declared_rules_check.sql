WITH judged AS (
    SELECT load_date, reading_id,
        unnest(['usage_range', 'signal_range', 'read_type_known', 'code_format',
            'read_before_load']) AS rule_name,
        unnest([
            usage_kwh BETWEEN 0 AND 1000,
            signal_pct BETWEEN 10 AND 100,
            read_type IN ('actual', 'estimated', 'self_read', 'corrected'),
            regexp_full_match(meter_code, '[A-Z]{2}-[0-9]{8}'),
            reading_date <= load_date
        ]) AS holds
    FROM meter_readings
)
SELECT load_date, rule_name, count(*) AS row_count, count(holds) AS judged_rows,
    count(*) FILTER (NOT holds) AS violations,
    min(reading_id) FILTER (NOT holds) AS first_reading_id,
    if(violations = 0, 'Passed', 'Failed') AS status
FROM judged
GROUP BY load_date, rule_name
