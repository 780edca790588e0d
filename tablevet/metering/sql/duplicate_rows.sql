SELECT reading_id, account_id, meter_code, reading_date, district, usage_kwh, load_date,
    count(*) OVER (PARTITION BY account_id, meter_code, reading_date) AS key_rows
FROM meter_readings
QUALIFY key_rows > 1
