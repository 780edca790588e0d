WITH loads AS (
    SELECT DISTINCT district, load_date FROM meter_readings
    WHERE district IS NOT NULL AND load_date IS NOT NULL
),
spans AS (
    SELECT district, min(load_date) AS oldest, max(max(load_date)) OVER () AS newest
    FROM loads GROUP BY district
),
expected AS (
    SELECT district, newest, unnest(generate_series(oldest, newest, INTERVAL 1 DAY))::DATE AS load_date
    FROM spans
),
missing AS (
    SELECT *, load_date - row_number() OVER (PARTITION BY district ORDER BY load_date)::INT AS run
    FROM expected ANTI JOIN loads USING (district, load_date)
)
SELECT district, min(load_date) AS gap_start, max(load_date) AS gap_end, count(*)::INT AS missing_days,
    bool_or(load_date = newest) AS still_open
FROM missing
GROUP BY district, run
