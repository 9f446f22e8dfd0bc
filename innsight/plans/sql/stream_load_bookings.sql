-- The streamed bookings table equals the batch-loaded one.
SELECT booking_code, guest_code, room_id, check_in_date, check_out_date, guests_count, total_price, status_code,
       booked_at, notes
FROM op_bookings
