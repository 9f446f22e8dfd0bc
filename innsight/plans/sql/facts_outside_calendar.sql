-- Loaded bookings with a date outside 2023-01-01 .. 2027-12-31.
SELECT booking_code, CAST(booked_at AS DATE) AS booked_date, check_in_date, check_out_date
FROM op_bookings
WHERE NOT (CAST(booked_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
           AND check_in_date BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
           AND check_out_date BETWEEN DATE '2023-01-01' AND DATE '2027-12-31')
