-- Active rooms with no live booking overlapping 2024-06-01 .. 2024-06-07.
SELECT h.hotel_name, r.room_number, rt.type_name AS room_type, r.price_per_night, r.floor
FROM op_rooms r
JOIN op_hotels h ON h.hotel_code = r.hotel_code
JOIN op_room_types rt ON rt.room_type_code = r.room_type_code
WHERE r.is_active
  AND NOT EXISTS (
      SELECT 1 FROM op_bookings b
      WHERE b.room_id = r.room_id
        AND b.status_code NOT IN ('CANCELLED', 'NO_SHOW')
        AND b.check_in_date < DATE '2024-06-07'
        AND b.check_out_date > DATE '2024-06-01')
ORDER BY h.hotel_name, r.price_per_night
