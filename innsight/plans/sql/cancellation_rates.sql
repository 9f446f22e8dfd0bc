-- Cancelled share of all bookings per hotel name and room type, one decimal.
SELECT hotel_name, room_type, total_bookings, cancelled,
       CAST(CAST((2 * 1000 * cancelled + total_bookings) // (2 * total_bookings) AS DECIMAL(30, 0)) * 0.1
            AS DECIMAL(4, 1)) AS cancellation_rate_pct
FROM (
    SELECT h.hotel_name, rt.type_name AS room_type,
           CAST(count(*) AS BIGINT) AS total_bookings,
           CAST(count(*) FILTER (WHERE b.status_code = 'CANCELLED') AS BIGINT) AS cancelled
    FROM op_bookings b
    JOIN op_rooms r ON r.room_id = b.room_id
    JOIN op_hotels h ON h.hotel_code = r.hotel_code
    JOIN op_room_types rt ON rt.room_type_code = r.room_type_code
    GROUP BY h.hotel_name, rt.type_name
)
