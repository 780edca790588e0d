UNPIVOT (
    SELECT count(*) - count(COLUMNS(['account_id', 'meter_code', 'reading_date'])) FROM meter_readings
)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
