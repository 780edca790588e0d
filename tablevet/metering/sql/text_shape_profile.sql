WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (memo), load_day AS load_value FROM invoice_feed)
    ON COLUMNS(* EXCLUDE (load_value)) INTO NAME column_name VALUE cell
)
SELECT column_name,
    regexp_replace(regexp_replace(regexp_replace(
        cell, '[0-9]+', '9', 'g'), '[a-z]+', 'a', 'g'), '[A-Z]+', 'A', 'g') AS shape,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
    min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
    min(cell) AS example, min(load_value) AS first_load
FROM cells
GROUP BY column_name, shape
