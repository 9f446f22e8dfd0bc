-- Rooms occupied and live stays per hotel for every covered night.
SELECT r.hotel_code, CAST(n.night AS DATE) AS night,
       CAST(count(DISTINCT b.room_id) AS BIGINT) AS rooms_occupied,
       CAST(count(*) AS BIGINT) AS stays
FROM op_bookings b
JOIN op_rooms r ON r.room_id = b.room_id
CROSS JOIN LATERAL generate_series(b.check_in_date, b.check_out_date - 1, INTERVAL 1 DAY) AS n(night)
WHERE b.status_code NOT IN ('CANCELLED', 'NO_SHOW')
GROUP BY r.hotel_code, n.night
