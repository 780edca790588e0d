WITH
-- include reading_measures.sql,
judged AS (
    SELECT DISTINCT load_date FROM meter_readings WHERE load_date IS NOT NULL ORDER BY 1 DESC LIMIT 7
),
limits AS (
    SELECT district, column_name, list(x ORDER BY x)[(count(*) + 19) // 20] AS lower_limit,
        list(x ORDER BY x)[(19 * count(*) + 19) // 20] AS upper_limit
    FROM measures WHERE isfinite(x) AND load_date NOT IN (FROM judged) GROUP BY district, column_name
)
SELECT m.district, load_date, m.column_name, lower_limit, upper_limit, count(*) AS value_count,
    count(*) FILTER (x < lower_limit) AS below_count, count(*) FILTER (x > upper_limit) AS above_count
FROM measures m
JOIN limits l ON m.district IS NOT DISTINCT FROM l.district AND m.column_name = l.column_name
WHERE isfinite(x) AND load_date IN (FROM judged) AND m.column_name != 'retries'
GROUP BY ALL
