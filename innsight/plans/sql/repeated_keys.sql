-- Primary keys on two or more raw rows, with the number of distinct full rows.
SELECT 'countries' AS table_name, CAST(country_code AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (country_code, country_name)) AS BIGINT) AS distinct_rows
FROM countries GROUP BY country_code HAVING count(*) >= 2
UNION ALL SELECT 'cities', city_code, count(*), count(DISTINCT (city_code, city_name, country_code))
FROM cities GROUP BY city_code HAVING count(*) >= 2
UNION ALL SELECT 'hotel_categories', category_code, count(*), count(DISTINCT (category_code, category_name, stars))
FROM hotel_categories GROUP BY category_code HAVING count(*) >= 2
UNION ALL SELECT 'hotels', hotel_code, count(*), count(DISTINCT (hotel_code, hotel_name, city_code, category_code,
       address, phone, email, check_in_time, check_out_time))
FROM hotels GROUP BY hotel_code HAVING count(*) >= 2
UNION ALL SELECT 'room_types', room_type_code, count(*),
       count(DISTINCT (room_type_code, type_name, max_guests, description))
FROM room_types GROUP BY room_type_code HAVING count(*) >= 2
UNION ALL SELECT 'rooms', CAST(room_id AS VARCHAR), count(*), count(DISTINCT (room_id, hotel_code, room_number,
       room_type_code, floor, price_per_night, is_active))
FROM rooms GROUP BY room_id HAVING count(*) >= 2
UNION ALL SELECT 'guests', guest_code, count(*), count(DISTINCT (guest_code, first_name, last_name, email, phone,
       date_of_birth, country_code, loyalty_points, registered_at))
FROM guests GROUP BY guest_code HAVING count(*) >= 2
UNION ALL SELECT 'guest_updates', guest_code, count(*), count(DISTINCT (guest_code, first_name, last_name, email,
       phone, date_of_birth, country_code, loyalty_points, registered_at))
FROM guest_updates GROUP BY guest_code HAVING count(*) >= 2
UNION ALL SELECT 'booking_statuses', status_code, count(*), count(DISTINCT (status_code, status_name, is_terminal))
FROM booking_statuses GROUP BY status_code HAVING count(*) >= 2
UNION ALL SELECT 'bookings', booking_code, count(*), count(DISTINCT (booking_code, guest_code, room_id,
       check_in_date, check_out_date, guests_count, total_price, status_code, booked_at, notes))
FROM bookings GROUP BY booking_code HAVING count(*) >= 2
UNION ALL SELECT 'payments', payment_code, count(*), count(DISTINCT (payment_code, booking_code, amount,
       payment_method, payment_date, is_refund, notes))
FROM payments GROUP BY payment_code HAVING count(*) >= 2
