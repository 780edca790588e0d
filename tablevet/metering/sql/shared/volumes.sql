-- The volume rule for every row of `loads(part, load_value, n)`.
volumes AS (
    SELECT *,
        row_number() OVER (PARTITION BY part ORDER BY load_value DESC NULLS LAST) = 1 AS is_newest,
        count(*) OVER (PARTITION BY part) AS loads_seen,
        CASE WHEN count(*) OVER earlier = 6 THEN avg(n) OVER earlier END AS trailing_avg,
        n / trailing_avg AS ratio,
        CASE WHEN ratio >= 0.4 THEN 'Passed' ELSE 'Failed' END AS status
    FROM loads
    WINDOW earlier AS (
        PARTITION BY part ORDER BY load_value NULLS FIRST ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
    )
)
