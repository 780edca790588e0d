SELECT * EXCLUDE (account_id, meter_code, reading_date) FROM meter_readings
