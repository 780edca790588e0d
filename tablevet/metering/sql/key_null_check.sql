WITH counts(table_name, column_name, null_count) AS (
    SELECT 'meter_readings', unnest(['account_id', 'meter_code', 'reading_date']),
        count(*) - unnest([count(account_id), count(meter_code), count(reading_date)])
    FROM meter_readings
    UNION ALL
    SELECT 'invoice_feed', unnest(['invoice_no', 'line_no']),
        count(*) - unnest([count(invoice_no), count(line_no)])
    FROM invoice_feed
    UNION ALL
    SELECT 'supply_accounts', 'account_id', count(*) - count(account_id) FROM supply_accounts
)
SELECT *, sum(null_count) OVER (PARTITION BY table_name)::BIGINT AS total_null_count,
    if(total_null_count > 0, 'Failed', 'Passed') AS status
FROM counts
