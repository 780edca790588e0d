WITH scoped AS (FROM meter_readings),
-- include readings_report.sql
FROM report
