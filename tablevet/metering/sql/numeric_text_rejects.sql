WITH
-- include numeric_text.sql
SELECT column_name, bad_value, count(*) AS row_count, min(load_day) AS first_load,
    max(load_day) AS last_load
FROM (
    UNPIVOT invoice_feed ON line_no, account_ref, amount, units, tax_rate
    INTO NAME column_name VALUE bad_value
), is_numeric_text
WHERE NOT regexp_full_match(bad_value, pattern)
    OR NOT coalesce(isfinite(TRY_CAST(bad_value AS DOUBLE)), false)
GROUP BY column_name, bad_value
