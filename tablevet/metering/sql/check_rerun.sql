WITH parted AS (
    SELECT 1 AS part, * FROM meter_readings
    UNION ALL
    SELECT DISTINCT 2, * FROM meter_readings
),
-- include violations.sql
SELECT check_name, part AS run_no, violations, if(violations > 0, 'Failed', 'Passed') AS status
FROM violations
WHERE (part = 2) = (check_name = 'find_duplicates')
