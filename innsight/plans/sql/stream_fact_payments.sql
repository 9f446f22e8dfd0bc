-- Payment facts with natural keys: payments in the calendar, their booking's hotel and guest.
SELECT p.payment_code, p.booking_code, r.hotel_code, b.guest_code,
       CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS payment_date_key,
       p.payment_method AS method_code, p.amount, p.is_refund,
       CASE WHEN p.is_refund THEN -p.amount ELSE p.amount END AS net_amount
FROM op_payments p
JOIN op_bookings b ON b.booking_code = p.booking_code
JOIN op_rooms r ON r.room_id = b.room_id
WHERE CAST(p.payment_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
