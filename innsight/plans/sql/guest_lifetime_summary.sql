-- Completed bookings, spend, last stay and competition rank by spend per guest.
SELECT g.guest_code,
       CAST(coalesce(t.n, 0) AS BIGINT) AS completed_bookings,
       CAST(t.spend AS DECIMAL(22, 2)) AS lifetime_spend,
       t.last_stay,
       CAST(CASE WHEN t.spend IS NULL THEN 1 + count(t.spend) OVER ()
                 ELSE rank() OVER (ORDER BY t.spend DESC NULLS LAST) END AS BIGINT) AS spend_rank
FROM op_guests g
LEFT JOIN (
    SELECT guest_code, count(*) AS n, sum(total_price) AS spend, max(check_in_date) AS last_stay
    FROM op_bookings WHERE status_code = 'COMPLETED' GROUP BY guest_code
) t ON t.guest_code = g.guest_code
