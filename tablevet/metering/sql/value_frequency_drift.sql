WITH
-- include reading_values.sql,
counts AS (
    SELECT in_load, column_name, text, count(*) AS n, dense_rank() OVER (ORDER BY in_load) AS load_no
    FROM reading_values
    WHERE in_load IS NOT NULL
        AND column_name IN ('account_id', 'district', 'channel', 'firmware', 'tariff')
    GROUP BY in_load, column_name, text
),
judged AS (SELECT DISTINCT in_load AS load_date, load_no AS judged_no FROM counts WHERE load_no > 6),
sides AS (
    SELECT load_date, column_name, sum(if(load_no = judged_no, n, 0)) AS now,
        sum(if(load_no < judged_no, n, 0)) AS earlier
    FROM judged JOIN counts ON load_no BETWEEN judged_no - 6 AND judged_no
    GROUP BY load_date, column_name, text
),
shares AS (
    SELECT *, now / sum(now) OVER one_load - earlier / sum(earlier) OVER one_load AS gain
    FROM sides WINDOW one_load AS (PARTITION BY load_date, column_name)
)
SELECT load_date, column_name, sum(abs(gain)) / 2 AS distance,
    count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (now = 0) AS lost_values
FROM shares
GROUP BY load_date, column_name
