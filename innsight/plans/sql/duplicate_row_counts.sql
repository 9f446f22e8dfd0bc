-- Rows, distinct full rows and distinct keys of each raw table.
SELECT 'countries' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (country_code, country_name)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT country_code) AS BIGINT) AS distinct_keys FROM countries
UNION ALL SELECT 'cities', count(*), count(DISTINCT (city_code, city_name, country_code)), count(DISTINCT city_code)
FROM cities
UNION ALL SELECT 'hotel_categories', count(*), count(DISTINCT (category_code, category_name, stars)),
       count(DISTINCT category_code) FROM hotel_categories
UNION ALL SELECT 'hotels', count(*), count(DISTINCT (hotel_code, hotel_name, city_code, category_code, address,
       phone, email, check_in_time, check_out_time)), count(DISTINCT hotel_code) FROM hotels
UNION ALL SELECT 'room_types', count(*), count(DISTINCT (room_type_code, type_name, max_guests, description)),
       count(DISTINCT room_type_code) FROM room_types
UNION ALL SELECT 'rooms', count(*), count(DISTINCT (room_id, hotel_code, room_number, room_type_code, floor,
       price_per_night, is_active)), count(DISTINCT room_id) FROM rooms
UNION ALL SELECT 'guests', count(*), count(DISTINCT (guest_code, first_name, last_name, email, phone,
       date_of_birth, country_code, loyalty_points, registered_at)), count(DISTINCT guest_code) FROM guests
UNION ALL SELECT 'guest_updates', count(*), count(DISTINCT (guest_code, first_name, last_name, email, phone,
       date_of_birth, country_code, loyalty_points, registered_at)), count(DISTINCT guest_code) FROM guest_updates
UNION ALL SELECT 'booking_statuses', count(*), count(DISTINCT (status_code, status_name, is_terminal)),
       count(DISTINCT status_code) FROM booking_statuses
UNION ALL SELECT 'bookings', count(*), count(DISTINCT (booking_code, guest_code, room_id, check_in_date,
       check_out_date, guests_count, total_price, status_code, booked_at, notes)), count(DISTINCT booking_code)
FROM bookings
UNION ALL SELECT 'payments', count(*), count(DISTINCT (payment_code, booking_code, amount, payment_method,
       payment_date, is_refund, notes)), count(DISTINCT payment_code) FROM payments
