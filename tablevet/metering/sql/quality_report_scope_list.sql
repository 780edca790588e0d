WITH scoped AS (FROM meter_readings WHERE district IN ('west', 'coast', 'miller''s vale')),
-- include readings_report.sql
FROM report
