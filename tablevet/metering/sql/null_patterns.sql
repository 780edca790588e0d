WITH patterns AS (
    SELECT load_date,
        list_filter(json_keys(to_json(r)), lambda name: json_type(to_json(r), name) = 'NULL') AS names
    FROM meter_readings r
)
SELECT array_to_string(names, ',') AS null_columns, count(*) AS row_count,
    list_has_any(names, ['account_id', 'meter_code', 'reading_date']) AS touches_key,
    min(load_date) AS first_load, max(load_date) AS last_load
FROM patterns
GROUP BY names
