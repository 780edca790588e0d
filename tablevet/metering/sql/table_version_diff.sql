WITH versions AS (
    SELECT DISTINCT * FROM meter_snapshots WHERE meter_code IS NOT NULL AND snapshot_day IS NOT NULL
), days AS (
    SELECT snapshot_day, lag(snapshot_day) OVER (ORDER BY snapshot_day) AS previous_day
    FROM versions GROUP BY snapshot_day QUALIFY previous_day IS NOT NULL
), spelled AS (
    -- Adding zero turns -0.0 into 0.0, and JSON has one spelling for all NaNs.
    SELECT meter_code, snapshot_day,
        coalesce(to_json(COLUMNS(* EXCLUDE (meter_code, snapshot_day)))::VARCHAR, '')
    FROM (SELECT * REPLACE (drift_ppm + 0 AS drift_ppm, gain + 0 AS gain,
        spare_ratio + 0 AS spare_ratio) FROM versions)
), cells AS (
    SELECT meter_code, snapshot_day, column_name, count(*) AS versions, min(cell) AS cell
    FROM (UNPIVOT spelled ON COLUMNS(* EXCLUDE (meter_code, snapshot_day))
        INTO NAME column_name VALUE cell)
    GROUP BY ALL
), pairs AS (
    SELECT days.*, new.column_name, old.cell AS was, new.cell AS became,
        old.versions + new.versions = 2 AS compared
    FROM days JOIN cells new USING (snapshot_day)
    LEFT JOIN cells old ON old.snapshot_day = previous_day
        AND old.meter_code = new.meter_code AND old.column_name = new.column_name
)
SELECT snapshot_day, previous_day, column_name,
    count(*) FILTER (compared) AS compared_keys,
    count(*) FILTER (NOT compared) AS ambiguous_keys,
    count(*) FILTER (compared AND was <> became AND '' NOT IN (was, became)) AS changed_cells,
    count(*) FILTER (compared AND was <> became AND became = '') AS lost_cells,
    count(*) FILTER (compared AND was <> became AND was = '') AS filled_cells
FROM pairs
GROUP BY ALL
