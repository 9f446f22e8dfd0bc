-- Every payment at every month end on or after it and before its stay begins.
SELECT r.hotel_code, m.month_end,
       CAST(sum(CASE WHEN p.is_refund THEN -p.amount ELSE p.amount END) AS DECIMAL(22, 2)) AS held,
       count(DISTINCT b.booking_code) AS bookings
FROM (SELECT last_day(CAST(d AS DATE)) AS month_end
      FROM generate_series(DATE '2023-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) g(d)) m
JOIN op_bookings b ON b.check_in_date > m.month_end
JOIN op_payments p ON p.booking_code = b.booking_code AND CAST(p.payment_date AS DATE) <= m.month_end
JOIN op_rooms r ON r.room_id = b.room_id
GROUP BY 1, 2
