-- The streamed payments table equals the batch-loaded one.
SELECT payment_code, booking_code, amount, payment_method, payment_date, is_refund, notes FROM op_payments
