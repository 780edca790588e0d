WITH
-- include reading_measures.sql,
loads AS (
    SELECT district, load_date, column_name, coalesce(list(x) FILTER (isfinite(x)), []) AS xs
    FROM measures WHERE load_date IS NOT NULL AND column_name != 'charge' GROUP BY ALL
),
ranges AS (
    SELECT *, list_min(xs) AS min_value, list_max(xs) AS max_value, list_avg(xs) AS avg_value,
        if(count(*) OVER earlier = 6, min(min_value) OVER earlier, NULL) AS prior_min,
        if(count(*) OVER earlier = 6, max(max_value) OVER earlier, NULL) AS prior_max
    FROM loads
    WINDOW earlier AS (
        PARTITION BY district, column_name ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE xs,
    if(prior_min IS NULL, NULL, len(list_filter(xs, lambda x: x < prior_min OR x > prior_max)))
        AS outside_count
FROM ranges
