-- Collections and refunds per method; the refund rate in integer arithmetic.
SELECT payment_method, total_payments, total_collected, total_refunds, total_refunded,
       CASE WHEN total_collected IS NULL OR total_refunded IS NULL OR total_collected = 0 THEN NULL
            ELSE CAST(CAST((2 * 10000 * CAST(total_refunded * 100 AS HUGEINT) + CAST(total_collected * 100 AS HUGEINT))
                           // (2 * CAST(total_collected * 100 AS HUGEINT)) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 2))
       END AS refund_rate_pct
FROM (
    SELECT payment_method,
           CAST(count(*) FILTER (WHERE NOT is_refund) AS BIGINT) AS total_payments,
           CAST(sum(amount) FILTER (WHERE NOT is_refund) AS DECIMAL(22, 2)) AS total_collected,
           CAST(count(*) FILTER (WHERE is_refund) AS BIGINT) AS total_refunds,
           CAST(sum(amount) FILTER (WHERE is_refund) AS DECIMAL(22, 2)) AS total_refunded
    FROM op_payments GROUP BY payment_method
)
