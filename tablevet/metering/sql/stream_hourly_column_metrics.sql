WITH
-- include reading_measures.sql
SELECT date_trunc('hour', ingested_at) AS window_start, column_name, count(*) AS row_count,
    count(*) - count(x) AS null_count, null_count * 20 > row_count AS over_limit,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS avg_value
FROM measures
WHERE column_name != 'charge'
GROUP BY window_start, column_name
