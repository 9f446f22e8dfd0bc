-- Tier of each distinct (guest, points) pair of the raw guests; NULL points are Platinum.
SELECT DISTINCT guest_code, loyalty_points,
       CASE WHEN loyalty_points < 500 THEN 'Bronze' WHEN loyalty_points < 2000 THEN 'Silver'
            WHEN loyalty_points < 5000 THEN 'Gold' ELSE 'Platinum' END AS loyalty_tier
FROM guests
