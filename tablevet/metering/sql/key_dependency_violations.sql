WITH owners AS (
    SELECT meter_code, account_id, count(*) AS n FROM meter_snapshots
    WHERE meter_code IS NOT NULL AND account_id IS NOT NULL GROUP BY ALL
)
SELECT meter_code, count(*) AS value_count, sum(n)::BIGINT AS row_count,
    first(account_id ORDER BY n DESC, account_id) AS usual_account_id,
    (sum(n) - max(n))::BIGINT AS other_rows
FROM owners
GROUP BY meter_code
HAVING count(*) > 1
