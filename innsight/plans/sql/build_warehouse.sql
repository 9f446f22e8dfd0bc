-- Row counts of a first warehouse build as of 2027-01-01.
SELECT 'dim_date' AS table_name, CAST(1826 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_location', count(*) FROM op_cities c JOIN op_countries co ON co.country_code = c.country_code
UNION ALL SELECT 'dim_hotel', count(*) FROM op_hotels h
    JOIN op_hotel_categories hc ON hc.category_code = h.category_code
    JOIN op_cities c ON c.city_code = h.city_code
    JOIN op_countries co ON co.country_code = c.country_code
UNION ALL SELECT 'dim_room_type', count(*) FROM op_room_types
UNION ALL SELECT 'dim_guest', count(*) FROM op_guests
UNION ALL SELECT 'dim_booking_status', count(*) FROM op_booking_statuses
UNION ALL SELECT 'dim_payment_method', count(DISTINCT payment_method) FROM op_payments
UNION ALL SELECT 'bridge_booking_guests', count(*) FROM op_bookings
UNION ALL SELECT 'fact_bookings', count(*) FROM fact_rows
UNION ALL SELECT 'fact_payments', count(*) FROM op_payments
    WHERE CAST(payment_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
UNION ALL SELECT 'dim_guest_current', count(*) FROM op_guests
