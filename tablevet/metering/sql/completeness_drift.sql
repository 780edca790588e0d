WITH
-- include reading_values.sql,
counts AS (
    SELECT in_load AS load_date, column_name, count(*) AS row_count,
        count(*) - count(text) AS null_count
    FROM reading_values WHERE in_load IS NOT NULL AND column_name != 'load_date' GROUP BY ALL
),
pooled AS (
    SELECT *, if(count(*) OVER earlier = 6, sum(row_count) OVER earlier, NULL) AS earlier_rows,
        sum(null_count) OVER earlier AS earlier_nulls
    FROM counts
    WINDOW earlier AS (
        PARTITION BY column_name ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
    )
)
SELECT load_date, column_name, row_count, null_count, 100 * null_count / row_count AS null_pct,
    100 * earlier_nulls / earlier_rows AS baseline_pct,
    20 * null_count * earlier_rows > (20 * earlier_nulls + earlier_rows) * row_count AS jumped
FROM pooled
