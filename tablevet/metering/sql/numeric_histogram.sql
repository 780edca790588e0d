WITH
-- include reading_measures.sql,
spans AS (
    SELECT column_name, min(x) AS low, max(x) AS high FROM measures WHERE isfinite(x) GROUP BY ALL
),
binned AS (
    SELECT column_name, if(high = low, 0, least(floor((x - low) / (high - low) * 20), 19)) AS bin_no,
        count(*) AS n
    FROM measures JOIN spans USING (column_name) WHERE isfinite(x) GROUP BY ALL
)
SELECT column_name, bin_no::INT AS bin_no, low + (high - low) * bin_no / 20 AS lower_edge,
    coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(20)) AS bin_no FROM spans) LEFT JOIN binned USING (column_name, bin_no)
