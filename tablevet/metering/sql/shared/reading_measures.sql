-- One row per reading and measure, nulls included.
measures AS (
    SELECT *
    FROM (
        SELECT district, load_date, ingested_at, usage_kwh, signal_pct,
            charge::DOUBLE AS charge, retries::DOUBLE AS retries
        FROM meter_readings
    )
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (usage_kwh, signal_pct, charge, retries))
)
