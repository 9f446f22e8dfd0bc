-- Raw booking codes sent with two or more distinct rows; first and last status in file order.
SELECT booking_code, versions, first_status, last_status
FROM (
    SELECT booking_code,
           CAST(count(DISTINCT (guest_code, room_id, check_in_date, check_out_date, guests_count, total_price,
                                status_code, booked_at, notes)) AS BIGINT) AS versions,
           list(status_code ORDER BY rn)[1] AS first_status,
           list(status_code ORDER BY rn DESC)[1] AS last_status
    FROM raw_bookings GROUP BY booking_code
)
WHERE versions >= 2
