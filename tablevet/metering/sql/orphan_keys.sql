SELECT account_id, count(*) AS row_count, min(load_date) AS first_load, max(load_date) AS last_load
FROM meter_readings
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM supply_accounts)
GROUP BY account_id
