WITH records AS (
    SELECT reading_id, ingested_at, meter_code, account_id, district, firmware, tariff,
        count(*) AS row_count
    FROM meter_readings WHERE meter_code <> 'UNKNOWN' GROUP BY ALL
), owners AS (
    SELECT meter_code, min(account_id) AS owner
    FROM account_meters GROUP BY meter_code HAVING count(DISTINCT account_id) = 1
), cells AS (
    SELECT *, unnest(['district', 'firmware', 'tariff']) AS column_name,
        unnest([district, firmware, tariff]) AS cell
    FROM (SELECT *, row_number() OVER (ORDER BY ingested_at, reading_id) AS place FROM records)
)
SELECT reading_id, 'account_id' AS column_name, owner::VARCHAR AS new_text,
    NULL::BIGINT AS source_reading_id, row_count
FROM records JOIN owners USING (meter_code)
WHERE account_id IS NULL
UNION ALL
SELECT gap.reading_id, gap.column_name, donor.cell, donor.reading_id, gap.row_count
FROM (FROM cells WHERE cell IS NULL) gap
ASOF JOIN (FROM cells WHERE cell IS NOT NULL) donor
    ON gap.meter_code = donor.meter_code AND gap.column_name = donor.column_name
    AND gap.place > donor.place
