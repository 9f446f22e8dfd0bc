-- Bookings with more guests than their room type allows.
SELECT b.booking_code, b.room_id, r.room_type_code, b.guests_count, t.max_guests
FROM op_bookings b
JOIN op_rooms r ON r.room_id = b.room_id
JOIN op_room_types t ON t.room_type_code = r.room_type_code
WHERE b.guests_count > t.max_guests
