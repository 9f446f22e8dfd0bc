-- Loaded bookings inside the 2023-01-01 .. 2027-12-31 calendar with their
-- hotel, room type, nights and nightly rate in cents (rounded half up).
fact_rows AS (
    SELECT b.*, r.hotel_code, r.room_type_code,
           CAST(b.check_out_date - b.check_in_date AS BIGINT) AS nights,
           (2 * CAST(b.total_price * 100 AS HUGEINT) + (b.check_out_date - b.check_in_date))
               // (2 * (b.check_out_date - b.check_in_date)) AS rate_cents
    FROM op_bookings b JOIN op_rooms r ON r.room_id = b.room_id
    WHERE CAST(b.booked_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
      AND b.check_in_date BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
      AND b.check_out_date BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
)
