-- Hotels without their time columns, filled from the declared defaults.
SELECT hotel_code, '14:00:00' AS check_in_time, '12:00:00' AS check_out_time FROM hotels
