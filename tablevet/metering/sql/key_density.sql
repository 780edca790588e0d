WITH
-- include reading_frequencies.sql
SELECT column_name, first(text ORDER BY n DESC, place) AS most_value, max(n) AS most_count,
    first(text ORDER BY n, place) AS least_value, min(n) AS least_count, avg(n) AS avg_count,
    count(*) AS distinct_values, sum(n)::BIGINT AS total_records
FROM frequencies
WHERE column_name IN ('account_id', 'meter_code', 'reading_date')
GROUP BY column_name
