SELECT * FROM meter_readings WHERE district = 'north'
