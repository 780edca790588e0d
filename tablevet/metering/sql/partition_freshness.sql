WITH loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date DESC) AS place, count(*) OVER () AS known,
        max(load_date) OVER () AS newest
    FROM meter_readings WHERE load_date IS NOT NULL GROUP BY load_date
)
SELECT district, max(load_date) AS last_load, (max(newest) - last_load)::INT AS days_behind,
    count(*) FILTER (place = 1) AS current_count,
    if(max(known) >= 7, count(*) FILTER (place BETWEEN 2 AND 7) / 6, NULL) AS trailing_avg,
    if(trailing_avg = 0, 0, current_count / trailing_avg) AS ratio,
    if(ratio >= 0.4, 'Passed', 'Failed') AS status
FROM meter_readings JOIN loads USING (load_date)
GROUP BY district
