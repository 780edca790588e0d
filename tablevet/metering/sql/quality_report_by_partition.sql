WITH parted AS (SELECT district AS part, * FROM meter_readings),
loads(part, load_value, n) AS (SELECT part, load_date, count(*) FROM parted GROUP BY ALL),
-- include violations.sql,
-- include volumes.sql
SELECT part AS district, check_name, violations::DOUBLE AS metric_value,
    if(violations > 0, 'Failed', 'Passed') AS status
FROM violations
UNION ALL
SELECT part, 'lud_density', ratio, status FROM volumes WHERE is_newest
