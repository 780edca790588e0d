SELECT account_id, meter_code, reading_date, count(*) AS row_count,
    count(DISTINCT r) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [district]) > 1, 'district', NULL),
        if(count(DISTINCT [channel]) > 1, 'channel', NULL),
        if(count(DISTINCT [firmware]) > 1, 'firmware', NULL),
        if(count(DISTINCT [tariff]) > 1, 'tariff', NULL),
        if(count(DISTINCT [read_type]) > 1, 'read_type', NULL),
        if(count(DISTINCT [usage_kwh]) > 1, 'usage_kwh', NULL),
        if(count(DISTINCT [signal_pct]) > 1, 'signal_pct', NULL),
        if(count(DISTINCT [charge]) > 1, 'charge', NULL),
        if(count(DISTINCT [retries]) > 1, 'retries', NULL),
        if(count(DISTINCT [remark]) > 1, 'remark', NULL)
    ) AS differing_columns,
    differing_columns != '' AS conflicting
FROM meter_readings r
GROUP BY account_id, meter_code, reading_date
HAVING count(*) > 1
