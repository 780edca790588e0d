WITH wide AS (
    SELECT 'meter_readings' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(* EXCLUDE (account_id, meter_code, reading_date)))
    FROM meter_readings
    UNION ALL BY NAME
    SELECT 'meter_snapshots' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(* EXCLUDE (meter_code, snapshot_day)))
    FROM meter_snapshots
    UNION ALL BY NAME
    SELECT 'supply_accounts' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(* EXCLUDE account_id))
    FROM supply_accounts
),
counts AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
)
SELECT table_name, column_name, null_count, row_count,
    (null_count * 100 // row_count) || '%' AS null_pct_label,
    null_count * 20 > row_count AS over_limit,
    if(bool_or(over_limit) OVER (PARTITION BY table_name), 'Failed', 'Passed') AS status
FROM counts
WHERE row_count > 0
