SELECT district,
    row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, account_id NULLS LAST)::INT
        AS key_rank,
    account_id, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY district) AS row_share
FROM meter_readings
GROUP BY district, account_id
QUALIFY key_rank <= 10
