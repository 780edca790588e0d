-- The six checks on `scoped`, given `key_columns(name)`, the rows per key as `key_groups(n)`, and
-- `loads(part, load_value, n)` with the load column's name as its part.
-- include numeric_text.sql,
-- include cells.sql,
-- include volumes.sql,
numbers AS (
    SELECT column_name, text,
        CASE
            WHEN regexp_matches(kind, '^(TINYINT|SMALLINT|INTEGER|BIGINT|FLOAT|DOUBLE|DECIMAL)')
                OR (kind = 'VARCHAR' AND regexp_full_match(text, pattern)
                    AND isfinite(TRY_CAST(text AS DOUBLE)))
            THEN TRY_CAST(text AS DOUBLE)
        END AS x
    FROM cells, is_numeric_text
),
profile AS (
    SELECT column_name, column_name IN (FROM key_columns) AS is_key,
        count(*) AS row_count, count(*) - count(text) AS null_count,
        count(x) > 0 AND count(x) = count(text) AS is_numeric,
        min(x) AS low, max(x) AS high, avg(x) AS mean
    FROM numbers GROUP BY column_name
),
key_values AS (
    SELECT column_name, count(*) AS n FROM cells
    WHERE column_name IN (FROM key_columns) GROUP BY column_name, text
),
metrics(check_name, column_name, metric, metric_value, fails) AS (
    SELECT 'find_duplicates', '*', 'duplicated_rows_count', count(*)::DOUBLE, count(*) > 0
    FROM key_groups WHERE n > 1
    UNION ALL
    SELECT 'find_nulls', column_name, 'null_count', null_count, null_count > 0
    FROM profile WHERE is_key
    UNION ALL
    SELECT 'check_completeness', column_name, 'null_pct', null_count * 100 // row_count,
        null_count * 20 > row_count
    FROM profile WHERE NOT is_key
    UNION ALL
    SELECT 'values_range', column_name, unnest(['min', 'max', 'avg']), unnest([low, high, mean]),
        false
    FROM profile WHERE is_numeric AND NOT is_key
    UNION ALL
    SELECT 'key_density', column_name,
        unnest(['max_count', 'min_count', 'avg_count', 'distinct_values', 'total_records']),
        unnest([max(n), min(n), avg(n), count(*), sum(n)]), false
    FROM key_values GROUP BY column_name
    UNION ALL
    SELECT 'lud_density', part,
        unnest(['max_count', 'min_count', 'avg_count', 'distinct_values', 'ratio_to_average']),
        unnest([max(n), min(n), avg(n), count(*), max(ratio) FILTER (is_newest)]),
        bool_or(is_newest AND status = 'Failed')
    FROM volumes GROUP BY part
),
report AS (
    SELECT * EXCLUDE fails,
        if(bool_or(fails) OVER (PARTITION BY check_name), 'Failed', 'Passed') AS status
    FROM metrics
)
