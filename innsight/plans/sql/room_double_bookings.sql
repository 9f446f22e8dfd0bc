-- Pairs of live bookings of one room sharing at least one night.
SELECT a.room_id, a.booking_code AS booking_code_a, b.booking_code AS booking_code_b,
       CAST(least(a.check_out_date, b.check_out_date) - greatest(a.check_in_date, b.check_in_date) AS INTEGER)
           AS overlap_nights
FROM op_bookings a
JOIN op_bookings b
  ON a.room_id = b.room_id AND a.booking_code < b.booking_code
 AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
WHERE a.status_code NOT IN ('CANCELLED', 'NO_SHOW') AND b.status_code NOT IN ('CANCELLED', 'NO_SHOW')
