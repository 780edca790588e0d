SELECT if(account_id IS NULL OR meter_code IS NULL OR reading_date IS NULL, 'quarantine', 'accepted')
        AS destination,
    load_date, count(*) AS row_count, sum(charge)::DECIMAL(22, 2) AS charge_total
FROM (SELECT DISTINCT * FROM meter_readings)
GROUP BY ALL
