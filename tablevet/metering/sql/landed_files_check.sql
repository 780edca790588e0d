WITH lines AS (
    SELECT file_name, coalesce(regexp_full_match(body, '\s*'), true) AS blank,
        if(json_valid(body), body, '0')::JSON AS j
    FROM gateway_lines
),
judged AS (
    SELECT file_name, blank, j ->> 'meter_code' AS meter_code, j ->> 'sent_on' AS sent_on,
        json_type(j) = 'OBJECT'
        AND (meter_code IS NULL OR json_type(j, 'meter_code') = 'VARCHAR')
        AND (sent_on IS NULL OR (
            regexp_full_match(sent_on, '\d{4}-\d\d-\d\d') AND TRY_CAST(sent_on AS DATE) IS NOT NULL))
        AND ((j ->> 'attempts') IS NULL OR (
            json_type(j, 'attempts') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(j ->> 'attempts' AS INTEGER) IS NOT NULL))
        AND ((j ->> 'signal_pct') IS NULL
            OR json_type(j, 'signal_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS parsed
    FROM lines
),
keyed AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL)
SELECT file_name, sum(if(blank, n, 0))::BIGINT AS blank_lines,
    sum(if(blank OR parsed, 0, n))::BIGINT AS malformed_lines,
    sum(if(parsed, n, 0))::BIGINT AS parsed_lines,
    count(*) FILTER (parsed AND n > 1) AS duplicate_groups,
    sum(if(parsed, n, 0) * ((meter_code IS NULL)::INT + (sent_on IS NULL)::INT))::BIGINT AS key_nulls,
    if(malformed_lines + duplicate_groups + key_nulls > 0, 'Failed', 'Passed') AS status
FROM keyed
GROUP BY file_name
