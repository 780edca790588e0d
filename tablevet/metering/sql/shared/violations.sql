-- The three counting checks for each `part` of `parted`, which is the readings with that column.
key_groups AS (
    SELECT part, count(*) AS n FROM parted GROUP BY part, account_id, meter_code, reading_date
),
null_counts AS (
    UNPIVOT (
        SELECT part, count(*) AS row_count, count(*) - count(COLUMNS(* EXCLUDE part))
        FROM parted GROUP BY part
    )
    ON COLUMNS(* EXCLUDE (part, row_count)) INTO NAME column_name VALUE null_count
),
violations(part, check_name, violations) AS (
    SELECT part, 'find_duplicates', count(*) FILTER (n > 1) FROM key_groups GROUP BY part
    UNION ALL
    SELECT part, 'find_nulls', sum(null_count)::BIGINT FROM null_counts
    WHERE column_name IN ('account_id', 'meter_code', 'reading_date') GROUP BY part
    UNION ALL
    SELECT part, 'check_completeness', count(*) FILTER (null_count * 20 > row_count)
    FROM null_counts
    WHERE column_name NOT IN ('account_id', 'meter_code', 'reading_date') GROUP BY part
)
