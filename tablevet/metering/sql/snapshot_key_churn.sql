WITH seen AS (
    SELECT DISTINCT snapshot_day AS seen_on, meter_code FROM meter_snapshots
    WHERE meter_code IS NOT NULL AND snapshot_day IS NOT NULL
),
days AS (
    SELECT seen_on AS snapshot_day, lag(seen_on) OVER (ORDER BY seen_on) AS previous_day
    FROM seen GROUP BY seen_on
),
presence AS (
    SELECT snapshot_day, previous_day, bool_or(seen_on = snapshot_day) AS now,
        bool_or(seen_on = previous_day) AS previously, bool_or(seen_on < previous_day) AS long_ago
    FROM days JOIN seen ON seen_on <= snapshot_day
    WHERE previous_day IS NOT NULL
    GROUP BY snapshot_day, previous_day, meter_code
)
SELECT snapshot_day, previous_day, count(*) FILTER (now) AS key_count,
    count(*) FILTER (now AND previously) AS kept_keys,
    count(*) FILTER (now AND NOT previously) AS added_keys,
    count(*) FILTER (previously AND NOT now) AS removed_keys,
    count(*) FILTER (now AND NOT previously AND long_ago) AS returned_keys
FROM presence
GROUP BY snapshot_day, previous_day
