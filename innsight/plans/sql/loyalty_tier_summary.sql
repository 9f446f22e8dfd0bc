-- Guests, bookings and spend per loyalty tier of the guest at the first build.
SELECT loyalty_tier, unique_guests, total_bookings,
       CAST(CAST((2 * 100 * total_bookings + unique_guests) // (2 * unique_guests) AS DECIMAL(30, 0)) * 0.01
            AS DECIMAL(20, 2)) AS avg_bookings_per_guest,
       total_revenue,
       CAST(CAST((2 * CAST(total_revenue * 100 AS HUGEINT) + total_bookings) // (2 * total_bookings) AS DECIMAL(30, 0))
            * 0.01 AS DECIMAL(16, 2)) AS avg_booking_value
FROM (
    SELECT CASE WHEN g.loyalty_points < 500 THEN 'Bronze' WHEN g.loyalty_points < 2000 THEN 'Silver'
                WHEN g.loyalty_points < 5000 THEN 'Gold' ELSE 'Platinum' END AS loyalty_tier,
           CAST(count(DISTINCT g.guest_code) AS BIGINT) AS unique_guests,
           CAST(count(*) AS BIGINT) AS total_bookings,
           CAST(sum(f.total_price) AS DECIMAL(22, 2)) AS total_revenue
    FROM fact_rows f JOIN op_guests g ON g.guest_code = f.guest_code
    GROUP BY 1
)
