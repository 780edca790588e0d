WITH
-- include reading_frequencies.sql
SELECT column_name, sum(n)::BIGINT AS total_records, sum(if(text IS NULL, n, 0))::BIGINT AS null_count,
    count(*) AS distinct_values, max(n) AS most_count, min(n) AS least_count, avg(n) AS avg_count
FROM frequencies
WHERE column_name IN ('account_id', 'meter_code', 'reading_date')
GROUP BY column_name
