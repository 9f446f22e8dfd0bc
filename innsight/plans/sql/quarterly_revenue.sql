-- Completed-booking revenue per check-in quarter, hotel country and category.
SELECT year, quarter, country_name, category_name, bookings, total_revenue, total_nights,
       CAST(CAST((2 * rate_cents + bookings) // (2 * bookings) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(14, 2))
           AS avg_nightly_rate
FROM (
    SELECT CAST(year(f.check_in_date) AS SMALLINT) AS year,
           CAST(quarter(f.check_in_date) AS SMALLINT) AS quarter,
           co.country_name, hc.category_name,
           CAST(count(*) AS BIGINT) AS bookings,
           CAST(sum(f.total_price) AS DECIMAL(22, 2)) AS total_revenue,
           CAST(sum(f.nights) AS BIGINT) AS total_nights,
           sum(f.rate_cents) AS rate_cents
    FROM fact_rows f
    JOIN op_booking_statuses s ON s.status_code = f.status_code
    JOIN op_hotels h ON h.hotel_code = f.hotel_code
    JOIN op_hotel_categories hc ON hc.category_code = h.category_code
    JOIN op_cities ci ON ci.city_code = h.city_code
    JOIN op_countries co ON co.country_code = ci.country_code
    WHERE s.is_terminal AND f.status_code = 'COMPLETED'
    GROUP BY 1, 2, 3, 4
)
