SELECT row_number() OVER (ORDER BY load_date DESC NULLS LAST)::INT AS load_rank, load_date,
    count(*) AS row_count
FROM meter_readings
GROUP BY load_date
QUALIFY load_rank <= 7
