-- Counts every one of the 127 sets. A set bit of `unused` stands for a column outside the set.
WITH combinations AS (
    SELECT grouping(account_id, meter_code, reading_date, district, channel, usage_kwh, load_date)
        AS unused, count(*) AS n
    FROM meter_readings
    GROUP BY CUBE (account_id, meter_code, reading_date, district, channel, usage_kwh, load_date)
),
qualifying AS (
    SELECT unused, count(*) AS distinct_keys, sum(n)::BIGINT AS row_count
    FROM combinations WHERE unused != 127 GROUP BY unused HAVING count(*) * 100 >= sum(n) * 95
),
names(bit, name) AS (
    VALUES (64, 'account_id'), (32, 'meter_code'), (16, 'reading_date'), (8, 'district'),
        (4, 'channel'), (2, 'usage_kwh'), (1, 'load_date')
)
SELECT string_agg(name, ',' ORDER BY bit DESC) AS key_columns, count(*)::INT AS column_count,
    distinct_keys, row_count
FROM qualifying q JOIN names ON q.unused & bit = 0
WHERE NOT EXISTS (
    FROM qualifying smaller WHERE smaller.unused != q.unused AND smaller.unused & q.unused = q.unused
)
GROUP BY unused, distinct_keys, row_count
