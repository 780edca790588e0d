WITH
-- include reading_frequencies.sql
SELECT column_name,
    first(text ORDER BY n DESC, place) AS most_value, max(n) AS most_count,
    arg_max(ties, n) AS most_ties,
    first(text ORDER BY n, place) AS least_value, min(n) AS least_count,
    arg_min(ties, n) AS least_ties
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, n) AS ties FROM frequencies)
WHERE column_name IN ('account_id', 'meter_code', 'reading_date', 'district', 'read_type', 'retries')
GROUP BY column_name
