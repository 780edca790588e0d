SELECT load_day, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 1) AS duplicate_groups,
    sum(n * ((invoice_no IS NULL)::INT + (line_no IS NULL)::INT))::BIGINT AS key_nulls,
    if(duplicate_groups + key_nulls > 0, 'Failed', 'Passed') AS status,
    if(status = 'Passed', row_count, 0) AS published_rows
FROM (SELECT load_day, invoice_no, line_no, count(*) AS n FROM invoice_feed GROUP BY ALL)
GROUP BY load_day
