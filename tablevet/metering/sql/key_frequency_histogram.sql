WITH
-- include reading_frequencies.sql
SELECT DISTINCT column_name, n AS rows_per_value,
    count(*) OVER (PARTITION BY column_name, n) AS value_count,
    sum(n) OVER (PARTITION BY column_name ORDER BY n) / sum(n) OVER (PARTITION BY column_name)
        AS cumulative_share
FROM frequencies
WHERE column_name IN ('account_id', 'meter_code', 'reading_date')
