WITH scoped AS (
    FROM meter_readings
    WHERE year(reading_date) = 2025 AND month(reading_date) = 3
        AND account_id IN (SELECT account_id FROM supply_accounts WHERE segment = 'estate')
),
-- include readings_report.sql
FROM report
