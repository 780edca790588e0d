SELECT DISTINCT ON (account_id, meter_code, reading_date)
    account_id, meter_code, reading_date, reading_id, usage_kwh, charge, load_date
FROM meter_readings
WHERE account_id IS NOT NULL AND meter_code IS NOT NULL AND reading_date IS NOT NULL
ORDER BY ingested_at DESC, reading_id DESC
