SELECT load_date, outcome, count(*) AS row_count, sum(charge)::DECIMAL(22, 2) AS charge_total
FROM (
    SELECT *,
        CASE
            WHEN account_id IS NULL OR meter_code IS NULL OR reading_date IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY account_id, meter_code, reading_date) > 1
                THEN 'duplicate_key'
            ELSE 'clean'
        END AS outcome
    FROM meter_readings
)
GROUP BY load_date, outcome
