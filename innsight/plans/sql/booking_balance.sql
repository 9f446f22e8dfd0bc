-- Each loaded booking's price against its payments and refunds.
SELECT b.booking_code, b.status_code, b.total_price,
       CAST(coalesce(p.paid, 0) AS DECIMAL(22, 2)) AS paid,
       CAST(coalesce(p.refunded, 0) AS DECIMAL(22, 2)) AS refunded,
       CAST(b.total_price - coalesce(p.paid, 0) + coalesce(p.refunded, 0) AS DECIMAL(24, 2)) AS balance
FROM op_bookings b
LEFT JOIN (
    SELECT booking_code, sum(amount) FILTER (WHERE NOT is_refund) AS paid,
           sum(amount) FILTER (WHERE is_refund) AS refunded
    FROM op_payments GROUP BY booking_code
) p ON p.booking_code = b.booking_code
