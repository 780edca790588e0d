WITH RECURSIVE loads AS (
    SELECT district, load_date, count(*) AS n,
        row_number() OVER (PARTITION BY district ORDER BY load_date) AS step
    FROM meter_readings WHERE load_date IS NOT NULL GROUP BY district, load_date
),
walk(district, step, load_date, n, baseline_avg, accepted_sizes) AS (
    SELECT district, step, load_date, n, NULL::DOUBLE, [n] FROM loads WHERE step = 1
    UNION ALL
    SELECT l.district, l.step, l.load_date, l.n,
        if(len(accepted_sizes) >= 6, list_avg(accepted_sizes[-6:]), NULL) AS baseline,
        if(l.n / baseline < 0.4, accepted_sizes, list_append(accepted_sizes, l.n))
    FROM walk w JOIN loads l ON l.district IS NOT DISTINCT FROM w.district AND l.step = w.step + 1
)
SELECT district, load_date, n AS row_count, baseline_avg, n / baseline_avg AS ratio,
    coalesce(ratio >= 0.4, true) AS accepted
FROM walk
