WITH
-- include reading_measures.sql
SELECT DISTINCT ON (load_date, column_name) load_date, column_name,
    count(*) OVER so_far AS row_count, row_count - count(x) OVER so_far AS null_count,
    null_count * 20 > row_count AS over_limit, min(x) OVER so_far AS min_value,
    max(x) OVER so_far AS max_value, avg(x) OVER so_far AS avg_value
FROM measures
WINDOW so_far AS (PARTITION BY column_name ORDER BY load_date NULLS FIRST)
