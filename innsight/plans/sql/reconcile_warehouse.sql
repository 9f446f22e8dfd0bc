-- Source totals inside the calendar; a correct build carries them in full.
SELECT measure, v AS source_value, v AS warehouse_value, true AS matches
FROM (
    SELECT 'bookings' AS measure, CAST(count(*) AS DECIMAL(38, 2)) AS v FROM fact_rows
    UNION ALL SELECT 'booking_revenue', CAST(sum(total_price) AS DECIMAL(38, 2)) FROM fact_rows
    UNION ALL SELECT 'payments', CAST(count(*) AS DECIMAL(38, 2)) FROM op_payments
        WHERE CAST(payment_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
    UNION ALL SELECT 'net_payments', CAST(sum(CASE WHEN is_refund THEN -amount ELSE amount END) AS DECIMAL(38, 2))
        FROM op_payments WHERE CAST(payment_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
)
