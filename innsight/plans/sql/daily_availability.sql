-- Active and free rooms per hotel for each night of June 2024.
SELECT r.hotel_code, CAST(d.stay_date AS DATE) AS stay_date,
       CAST(count(*) AS BIGINT) AS active_rooms,
       CAST(count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM op_bookings b
           WHERE b.room_id = r.room_id AND b.status_code NOT IN ('CANCELLED', 'NO_SHOW')
             AND b.check_in_date <= CAST(d.stay_date AS DATE) AND CAST(d.stay_date AS DATE) < b.check_out_date))
            AS BIGINT) AS free_rooms
FROM op_rooms r, generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) AS d(stay_date)
WHERE r.is_active
GROUP BY r.hotel_code, d.stay_date
