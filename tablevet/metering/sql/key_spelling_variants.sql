WITH spellings AS (
    SELECT meter_code, count(*) AS n FROM meter_readings WHERE meter_code IS NOT NULL GROUP BY ALL
)
SELECT translate(trim(meter_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS plain_code,
    count(*) AS spelling_count, sum(n)::BIGINT AS row_count,
    first(meter_code ORDER BY n DESC, meter_code) AS usual_spelling,
    (sum(n) - max(n))::BIGINT AS other_rows
FROM spellings
GROUP BY plain_code
HAVING count(*) > 1
