-- include reading_values.sql,
-- Rows per value of each column, with the value's place in the order of the column's type.
frequencies AS (
    SELECT column_name, text, count(*) AS n,
        row_number() OVER (
            PARTITION BY column_name
            ORDER BY CASE WHEN column_name IN ('account_id', 'retries') THEN text::BIGINT END, text
        ) AS place
    FROM reading_values
    GROUP BY column_name, text
)
