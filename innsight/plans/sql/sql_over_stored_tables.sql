-- Guests per country name and loyalty tier.
SELECT c.country_name, CASE WHEN g.loyalty_points < 500 THEN 'Bronze' WHEN g.loyalty_points < 2000 THEN 'Silver'
                            WHEN g.loyalty_points < 5000 THEN 'Gold' ELSE 'Platinum' END AS loyalty_tier, count(*) AS guests
FROM op_guests g LEFT JOIN op_countries c ON c.country_code = g.country_code
GROUP BY 1, 2
