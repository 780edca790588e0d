WITH counts(key_name, is_null, n) AS (
    SELECT 'site', site IS NULL, count(*) FROM meter_snapshots GROUP BY site
    UNION ALL
    SELECT 'site.grid_y', site.grid_y IS NULL, count(*) FROM meter_snapshots GROUP BY site.grid_y
    UNION ALL
    SELECT 'alarms', alarms IS NULL, count(*) FROM meter_snapshots GROUP BY alarms
    UNION ALL
    SELECT 'seal', seal IS NULL, count(*) FROM meter_snapshots GROUP BY seal
    UNION ALL
    SELECT 'drift_ppm', drift_ppm IS NULL, count(*) FROM meter_snapshots GROUP BY drift_ppm
    UNION ALL
    SELECT 'gain', gain IS NULL, count(*) FROM meter_snapshots GROUP BY gain
)
SELECT key_name, sum(if(is_null, n, 0))::BIGINT AS null_count, count(*) AS distinct_values,
    count(*) FILTER (n > 1) AS duplicate_groups, max(n) AS max_count
FROM counts
GROUP BY key_name
