SELECT load_date, count(*) AS row_count, count(*) FILTER (days IN (0, 1)) AS on_time_rows,
    count(*) FILTER (days > 1) AS late_rows, count(*) FILTER (days < 0) AS future_rows,
    count(*) FILTER (reading_date IS NULL) AS undated_rows,
    count(DISTINCT reading_date) FILTER (days > 1) AS days_touched, max(days)::INT AS max_lag
FROM (SELECT *, load_date - reading_date AS days FROM meter_readings WHERE load_date IS NOT NULL)
GROUP BY load_date
