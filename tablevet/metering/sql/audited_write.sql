WITH
-- include reading_values.sql,
nulls AS (
    SELECT count(*) FILTER (column_name IN ('account_id', 'meter_code', 'reading_date')) AS key_nulls,
        count(*) - key_nulls AS other_nulls
    FROM reading_values WHERE text IS NULL
)
SELECT unnest(['source', 'written']) AS side, count(*) AS row_count,
    (SELECT key_nulls FROM nulls) AS key_nulls, (SELECT other_nulls FROM nulls) AS other_nulls,
    min(usage_kwh) AS usage_min, max(usage_kwh) AS usage_max, avg(usage_kwh) AS usage_avg,
    sum(charge)::DECIMAL(22, 2) AS charge_total
FROM meter_readings
