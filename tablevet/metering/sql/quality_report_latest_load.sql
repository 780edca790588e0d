WITH scoped AS (FROM meter_readings WHERE load_date = (SELECT max(load_date) FROM meter_readings)),
-- include readings_report.sql
FROM report WHERE check_name != 'lud_density'
