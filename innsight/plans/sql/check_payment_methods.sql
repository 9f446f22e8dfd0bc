-- Raw payments whose method is not one of the five codes, with the stored value.
SELECT 'payments' AS table_name, 'domain:payment_method' AS rule, payment_code AS key, payment_method AS value
FROM payments
WHERE payment_method NOT IN ('credit_card', 'debit_card', 'cash', 'bank_transfer', 'online_wallet')
