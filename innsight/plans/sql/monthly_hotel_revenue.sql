-- Live bookings per hotel name and month booked; the mean is rounded half up
-- to six places with integer arithmetic so no step goes through doubles.
SELECT hotel_name, booking_month, total_bookings, gross_revenue,
       CAST(CAST((2 * cents * 10000 + total_bookings) // (2 * total_bookings) AS DECIMAL(30, 0)) * 0.000001
            AS DECIMAL(16, 6)) AS avg_booking_value,
       total_nights_sold
FROM (
    SELECT h.hotel_name,
           CAST(date_trunc('month', b.booked_at) AS DATE) AS booking_month,
           CAST(count(*) AS BIGINT) AS total_bookings,
           CAST(sum(b.total_price) AS DECIMAL(22, 2)) AS gross_revenue,
           CAST(sum(b.total_price) * 100 AS HUGEINT) AS cents,
           CAST(sum(b.check_out_date - b.check_in_date) AS BIGINT) AS total_nights_sold
    FROM op_bookings b
    JOIN op_rooms r ON r.room_id = b.room_id
    JOIN op_hotels h ON h.hotel_code = r.hotel_code
    WHERE b.status_code NOT IN ('CANCELLED', 'NO_SHOW')
    GROUP BY h.hotel_name, CAST(date_trunc('month', b.booked_at) AS DATE)
)
