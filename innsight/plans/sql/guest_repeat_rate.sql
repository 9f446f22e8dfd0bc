-- Guests who return within twelve months of their first completed stay.
SELECT CAST(year(f.day) AS SMALLINT) AS year, CAST(quarter(f.day) AS SMALLINT) AS quarter, f.tier,
       count(*) AS guests, count(*) FILTER (WHERE f.again) AS repeat_guests,
       CAST((2000 * count(*) FILTER (WHERE f.again) + count(*)) // (2 * count(*)) / 10 AS DECIMAL(12, 1)) AS repeat_rate_pct,
       CAST(max(date_trunc('quarter', f.day) + INTERVAL 3 MONTH - INTERVAL 1 DAY + INTERVAL 12 MONTH) AS DATE) < DATE '2027-01-01' AS complete
FROM (
    SELECT s.day, CASE WHEN g.loyalty_points < 500 THEN 'Bronze' WHEN g.loyalty_points < 2000 THEN 'Silver'
                       WHEN g.loyalty_points < 5000 THEN 'Gold' ELSE 'Platinum' END AS tier,
           EXISTS (SELECT 1 FROM op_bookings b WHERE b.guest_code = s.guest_code AND b.status_code = 'COMPLETED'
                   AND b.check_in_date > s.day AND b.check_in_date <= s.day + INTERVAL 12 MONTH) AS again
    FROM (SELECT guest_code, min(check_in_date) AS day FROM op_bookings WHERE status_code = 'COMPLETED' GROUP BY guest_code) s
    JOIN op_guests g ON g.guest_code = s.guest_code
) f
GROUP BY 1, 2, 3
