-- One row per reading and column, with the value as text.
reading_values AS (
    SELECT *
    FROM (
        SELECT district AS in_district, load_date AS in_load, COLUMNS(*)::VARCHAR
        FROM meter_readings
    )
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (in_district, in_load))))
)
