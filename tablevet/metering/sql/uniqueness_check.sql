WITH repeated(table_name, duplicate_groups) AS (
    SELECT 'meter_readings', count(*) FROM (
        SELECT 1 FROM meter_readings GROUP BY account_id, meter_code, reading_date HAVING count(*) > 1
    )
    UNION ALL
    SELECT 'supply_accounts', count(*)
    FROM (SELECT 1 FROM supply_accounts GROUP BY account_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'lineitem', count(*)
    FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)
)
SELECT *, if(duplicate_groups > 0, 'Failed', 'Passed') AS status FROM repeated
