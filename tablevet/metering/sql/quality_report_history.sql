WITH parted AS (SELECT load_date AS part, * FROM meter_readings WHERE load_date IS NOT NULL),
-- include violations.sql,
history AS (
    SELECT part AS load_date, check_name, violations, if(violations > 0, 'Failed', 'Passed') AS status
    FROM violations
),
runs AS (
    SELECT *, lag(status) OVER timeline AS previous_status,
        row_number() OVER timeline
            - row_number() OVER (PARTITION BY check_name, status ORDER BY load_date) AS run
    FROM history
    WINDOW timeline AS (PARTITION BY check_name ORDER BY load_date)
)
SELECT * EXCLUDE run, min(load_date) OVER (PARTITION BY check_name, status, run) AS status_since
FROM runs
