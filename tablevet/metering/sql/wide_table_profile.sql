SELECT column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
    null_count * 20 > row_count AS over_limit,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS avg_value
FROM interval_profiles UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('^kw_')))
GROUP BY column_name
