-- Facts of the bookings inside the calendar after each booking took its last valid
-- raw row, where that row's guest, room and status are loaded.
WITH latest AS (
    SELECT * FROM raw_bookings
    WHERE NOT (booking_code IS NULL OR guest_code IS NULL OR room_id IS NULL OR check_in_date IS NULL
               OR check_out_date IS NULL OR guests_count IS NULL OR total_price IS NULL
               OR status_code IS NULL OR booked_at IS NULL
               OR (guests_count > 0) IS FALSE OR (total_price >= 0) IS FALSE
               OR (check_out_date > check_in_date) IS FALSE
               OR (length(booking_code) > 20) IS TRUE OR (length(guest_code) > 20) IS TRUE
               OR (length(status_code) > 20) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY booking_code ORDER BY rn DESC) = 1
),
updates AS (
    SELECT booking_code, guest_code, room_id, check_in_date, check_out_date, guests_count, total_price, status_code, booked_at
    FROM latest
    WHERE guest_code IN (SELECT guest_code FROM op_guests)
      AND room_id IN (SELECT room_id FROM op_rooms)
      AND status_code IN (SELECT status_code FROM op_booking_statuses)
),
corrected AS (
    SELECT * FROM updates
    UNION ALL
    SELECT booking_code, guest_code, room_id, check_in_date, check_out_date, guests_count, total_price, status_code, booked_at
    FROM op_bookings WHERE booking_code NOT IN (SELECT booking_code FROM updates)
)
SELECT c.booking_code, c.guest_code, r.hotel_code, r.room_type_code, c.status_code,
       CAST(strftime(c.booked_at, '%Y%m%d') AS INTEGER) AS booked_date_key,
       CAST(strftime(c.check_in_date, '%Y%m%d') AS INTEGER) AS check_in_date_key,
       CAST(strftime(c.check_out_date, '%Y%m%d') AS INTEGER) AS check_out_date_key,
       CAST(c.check_out_date - c.check_in_date AS SMALLINT) AS nights, c.guests_count, c.total_price,
       CAST(CAST((2 * CAST(c.total_price * 100 AS HUGEINT) + (c.check_out_date - c.check_in_date))
                 // (2 * (c.check_out_date - c.check_in_date)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_price_per_night
FROM corrected c JOIN op_rooms r ON r.room_id = c.room_id
WHERE CAST(c.booked_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
  AND c.check_in_date BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
  AND c.check_out_date BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
