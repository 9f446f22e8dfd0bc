-- Every guest with their completed bookings; the ten highest spenders.
SELECT g.guest_code,
       g.first_name || ' ' || g.last_name AS guest_name,
       g.email,
       c.country_name,
       g.loyalty_points,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_bookings,
       CAST(t.spend AS DECIMAL(22, 2)) AS lifetime_spend,
       CAST(CAST((2 * CAST(t.spend * 100 AS HUGEINT) * 10000 + t.n) // (2 * t.n) AS DECIMAL(30, 0)) * 0.000001
            AS DECIMAL(16, 6)) AS avg_booking_value,
       t.last_stay
FROM op_guests g
LEFT JOIN (
    SELECT guest_code, count(*) AS n, sum(total_price) AS spend, max(check_in_date) AS last_stay
    FROM op_bookings WHERE status_code = 'COMPLETED' GROUP BY guest_code
) t ON t.guest_code = g.guest_code
LEFT JOIN op_countries c ON c.country_code = g.country_code
ORDER BY t.spend DESC NULLS LAST, g.guest_code
LIMIT 10
