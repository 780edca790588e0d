SELECT account_id, meter_code, reading_date, count(*) AS row_count
FROM meter_readings
GROUP BY ALL
HAVING count(*) > 1
