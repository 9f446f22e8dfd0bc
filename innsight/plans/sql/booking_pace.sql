-- Live bookings per hotel, arrival month and days-ahead bucket, with room-nights
-- on the books by the end of each bucket, longest lead first.
SELECT hotel_code, arrival_month, lead_bucket, bookings, room_nights,
       CAST(sum(room_nights) OVER (PARTITION BY hotel_code, arrival_month ORDER BY bucket_rank
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS room_nights_on_books
FROM (
    SELECT r.hotel_code, CAST(date_trunc('month', b.check_in_date) AS DATE) AS arrival_month,
           CASE WHEN b.check_in_date - CAST(b.booked_at AS DATE) >= 181 THEN '181+'
                WHEN b.check_in_date - CAST(b.booked_at AS DATE) >= 91 THEN '91-180'
                WHEN b.check_in_date - CAST(b.booked_at AS DATE) >= 31 THEN '31-90'
                WHEN b.check_in_date - CAST(b.booked_at AS DATE) >= 8 THEN '8-30'
                ELSE '0-7' END AS lead_bucket,
           CASE WHEN b.check_in_date - CAST(b.booked_at AS DATE) >= 181 THEN 1
                WHEN b.check_in_date - CAST(b.booked_at AS DATE) >= 91 THEN 2
                WHEN b.check_in_date - CAST(b.booked_at AS DATE) >= 31 THEN 3
                WHEN b.check_in_date - CAST(b.booked_at AS DATE) >= 8 THEN 4
                ELSE 5 END AS bucket_rank,
           CAST(count(*) AS BIGINT) AS bookings,
           CAST(sum(b.check_out_date - b.check_in_date) AS BIGINT) AS room_nights
    FROM op_bookings b JOIN op_rooms r ON r.room_id = b.room_id
    WHERE b.status_code NOT IN ('CANCELLED', 'NO_SHOW')
    GROUP BY 1, 2, 3, 4
)
