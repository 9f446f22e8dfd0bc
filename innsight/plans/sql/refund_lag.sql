-- Days between a payment and its refund; the first valid link names the payment.
SELECT m.hotel_code, r.payment_method, count(*) AS refunds, count(l.payment_code) AS linked_refunds,
       CAST(sign(sum(l.lag)) * ((20 * abs(sum(l.lag)) + count(l.lag)) // nullif(2 * count(l.lag), 0)) / 10 AS DECIMAL(18, 1)) AS avg_lag_days,
       CAST(median(l.lag) AS DECIMAL(12, 1)) AS median_lag_days, max(l.lag) AS max_lag_days
FROM op_payments r
JOIN op_bookings b ON b.booking_code = r.booking_code
JOIN op_rooms m ON m.room_id = b.room_id
LEFT JOIN (
    SELECT k.payment_code, CAST(date_diff('day', CAST(o.payment_date AS DATE), CAST(q.payment_date AS DATE)) AS INTEGER) AS lag
    FROM (SELECT *, row_number() OVER () AS rn FROM refund_links) k
    JOIN op_payments q ON q.payment_code = k.payment_code AND q.is_refund
    JOIN op_payments o ON o.payment_code = k.original_payment_code AND NOT o.is_refund AND o.booking_code = q.booking_code
    QUALIFY row_number() OVER (PARTITION BY k.payment_code ORDER BY k.rn) = 1
) l ON l.payment_code = r.payment_code
WHERE r.is_refund
GROUP BY 1, 2
