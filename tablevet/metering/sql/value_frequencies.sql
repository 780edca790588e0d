WITH
-- include reading_frequencies.sql
SELECT column_name, text AS value_text, n AS row_count
FROM frequencies
WHERE column_name IN ('account_id', 'meter_code', 'reading_date', 'load_date')
