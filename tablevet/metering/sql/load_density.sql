SELECT first(load_date ORDER BY n DESC, load_date NULLS LAST) AS most_value, max(n) AS most_count,
    first(load_date ORDER BY n, load_date NULLS LAST) AS least_value, min(n) AS least_count,
    avg(n) AS avg_count, count(*) AS distinct_values
FROM (SELECT load_date, count(*) AS n FROM meter_readings GROUP BY load_date)
HAVING count(*) > 0
