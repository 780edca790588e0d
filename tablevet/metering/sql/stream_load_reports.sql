WITH parted AS (SELECT {'district': district, 'load_date': load_date} AS part, * FROM meter_readings),
-- include violations.sql
SELECT part.district, part.load_date, any_value(n) AS row_count,
    max(violations) FILTER (check_name = 'find_duplicates') AS duplicate_groups,
    max(violations) FILTER (check_name = 'find_nulls') AS key_nulls,
    max(violations::INT) FILTER (check_name = 'check_completeness') AS incomplete_columns,
    if(max(violations) > 0, 'Failed', 'Passed') AS status
FROM violations JOIN (SELECT part, count(*) AS n FROM parted GROUP BY part) USING (part)
GROUP BY part
