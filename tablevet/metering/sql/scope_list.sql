SELECT * FROM meter_readings WHERE district IN ('west', 'coast', 'miller''s vale')
