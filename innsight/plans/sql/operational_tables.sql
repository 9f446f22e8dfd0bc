-- The ten operational tables as load_operational leaves them, written as
-- DuckDB common table expressions over the raw extracts (views named after
-- the tables). A raw row is dropped when it breaks a row rule; the first
-- surviving row per primary key in file order is kept; a kept row is then
-- dropped when its alternate key equals that of an earlier kept row or a
-- non-NULL reference names no kept parent row.
raw_countries AS (SELECT *, row_number() OVER () AS rn FROM countries),
first_countries AS (
    SELECT * FROM raw_countries
    WHERE NOT (country_code IS NULL OR country_name IS NULL
               OR (length(country_code) > 2) IS TRUE OR (length(country_name) > 100) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY rn) = 1
),
op_countries AS (
    SELECT country_code, country_name FROM first_countries f
    WHERE rn = (SELECT min(rn) FROM first_countries g WHERE g.country_name = f.country_name)
),
raw_cities AS (SELECT *, row_number() OVER () AS rn FROM cities),
first_cities AS (
    SELECT * FROM raw_cities
    WHERE NOT (city_code IS NULL OR city_name IS NULL OR country_code IS NULL
               OR (length(city_code) > 10) IS TRUE OR (length(city_name) > 100) IS TRUE
               OR (length(country_code) > 2) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY rn) = 1
),
op_cities AS (
    SELECT city_code, city_name, country_code FROM first_cities f
    WHERE rn = (SELECT min(rn) FROM first_cities g WHERE g.city_name = f.city_name AND g.country_code = f.country_code)
      AND f.country_code IN (SELECT country_code FROM op_countries)
),
raw_hotel_categories AS (SELECT *, row_number() OVER () AS rn FROM hotel_categories),
first_hotel_categories AS (
    SELECT * FROM raw_hotel_categories
    WHERE NOT (category_code IS NULL OR category_name IS NULL
               OR (stars BETWEEN 1 AND 5) IS FALSE
               OR (length(category_code) > 10) IS TRUE OR (length(category_name) > 50) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY category_code ORDER BY rn) = 1
),
op_hotel_categories AS (
    SELECT category_code, category_name, stars FROM first_hotel_categories f
    WHERE rn = (SELECT min(rn) FROM first_hotel_categories g WHERE g.category_name = f.category_name)
),
raw_hotels AS (SELECT *, row_number() OVER () AS rn FROM hotels),
first_hotels AS (
    SELECT * FROM raw_hotels
    WHERE NOT (hotel_code IS NULL OR hotel_name IS NULL OR city_code IS NULL OR category_code IS NULL
               OR check_in_time IS NULL OR check_out_time IS NULL
               OR (length(hotel_code) > 10) IS TRUE OR (length(hotel_name) > 150) IS TRUE
               OR (length(city_code) > 10) IS TRUE OR (length(category_code) > 10) IS TRUE
               OR (length(address) > 255) IS TRUE OR (length(phone) > 30) IS TRUE OR (length(email) > 100) IS TRUE
               OR NOT regexp_full_match(check_in_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               OR NOT regexp_full_match(check_out_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
    QUALIFY row_number() OVER (PARTITION BY hotel_code ORDER BY rn) = 1
),
op_hotels AS (
    SELECT hotel_code, hotel_name, city_code, category_code, address, phone, email, check_in_time, check_out_time
    FROM first_hotels
    WHERE city_code IN (SELECT city_code FROM op_cities)
      AND category_code IN (SELECT category_code FROM op_hotel_categories)
),
raw_room_types AS (SELECT *, row_number() OVER () AS rn FROM room_types),
first_room_types AS (
    SELECT * FROM raw_room_types
    WHERE NOT (room_type_code IS NULL OR type_name IS NULL OR max_guests IS NULL
               OR (max_guests > 0) IS FALSE
               OR (length(room_type_code) > 10) IS TRUE OR (length(type_name) > 50) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY room_type_code ORDER BY rn) = 1
),
op_room_types AS (
    SELECT room_type_code, type_name, max_guests, description FROM first_room_types f
    WHERE rn = (SELECT min(rn) FROM first_room_types g WHERE g.type_name = f.type_name)
),
raw_rooms AS (SELECT *, row_number() OVER () AS rn FROM rooms),
first_rooms AS (
    SELECT * FROM raw_rooms
    WHERE NOT (room_id IS NULL OR hotel_code IS NULL OR room_number IS NULL OR room_type_code IS NULL
               OR price_per_night IS NULL OR is_active IS NULL
               OR (price_per_night > 0) IS FALSE
               OR (length(hotel_code) > 10) IS TRUE OR (length(room_number) > 10) IS TRUE
               OR (length(room_type_code) > 10) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY rn) = 1
),
op_rooms AS (
    SELECT room_id, hotel_code, room_number, room_type_code, floor, price_per_night, is_active FROM first_rooms f
    WHERE rn = (SELECT min(rn) FROM first_rooms g WHERE g.hotel_code = f.hotel_code AND g.room_number = f.room_number)
      AND hotel_code IN (SELECT hotel_code FROM op_hotels)
      AND room_type_code IN (SELECT room_type_code FROM op_room_types)
),
raw_guests AS (SELECT *, row_number() OVER () AS rn FROM guests),
first_guests AS (
    SELECT * FROM raw_guests
    WHERE NOT (guest_code IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
               OR loyalty_points IS NULL OR registered_at IS NULL
               OR (loyalty_points >= 0) IS FALSE
               OR (length(guest_code) > 20) IS TRUE OR (length(first_name) > 80) IS TRUE
               OR (length(last_name) > 80) IS TRUE OR (length(email) > 100) IS TRUE
               OR (length(phone) > 30) IS TRUE OR (length(country_code) > 2) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY guest_code ORDER BY rn) = 1
),
op_guests AS (
    SELECT guest_code, first_name, last_name, email, phone, date_of_birth, country_code, loyalty_points, registered_at
    FROM first_guests f
    WHERE rn = (SELECT min(rn) FROM first_guests g WHERE g.email = f.email)
      AND (country_code IS NULL OR country_code IN (SELECT country_code FROM op_countries))
),
raw_booking_statuses AS (SELECT *, row_number() OVER () AS rn FROM booking_statuses),
first_booking_statuses AS (
    SELECT * FROM raw_booking_statuses
    WHERE NOT (status_code IS NULL OR status_name IS NULL OR is_terminal IS NULL
               OR (length(status_code) > 20) IS TRUE OR (length(status_name) > 50) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY status_code ORDER BY rn) = 1
),
op_booking_statuses AS (
    SELECT status_code, status_name, is_terminal FROM first_booking_statuses f
    WHERE rn = (SELECT min(rn) FROM first_booking_statuses g WHERE g.status_name = f.status_name)
),
raw_bookings AS (SELECT *, row_number() OVER () AS rn FROM bookings),
first_bookings AS (
    SELECT * FROM raw_bookings
    WHERE NOT (booking_code IS NULL OR guest_code IS NULL OR room_id IS NULL OR check_in_date IS NULL
               OR check_out_date IS NULL OR guests_count IS NULL OR total_price IS NULL
               OR status_code IS NULL OR booked_at IS NULL
               OR (guests_count > 0) IS FALSE OR (total_price >= 0) IS FALSE
               OR (check_out_date > check_in_date) IS FALSE
               OR (length(booking_code) > 20) IS TRUE OR (length(guest_code) > 20) IS TRUE
               OR (length(status_code) > 20) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY booking_code ORDER BY rn) = 1
),
op_bookings AS (
    SELECT booking_code, guest_code, room_id, check_in_date, check_out_date, guests_count, total_price,
           status_code, booked_at, notes
    FROM first_bookings
    WHERE guest_code IN (SELECT guest_code FROM op_guests)
      AND room_id IN (SELECT room_id FROM op_rooms)
      AND status_code IN (SELECT status_code FROM op_booking_statuses)
),
raw_payments AS (SELECT *, row_number() OVER () AS rn FROM payments),
first_payments AS (
    SELECT * FROM raw_payments
    WHERE NOT (payment_code IS NULL OR booking_code IS NULL OR amount IS NULL OR payment_method IS NULL
               OR payment_date IS NULL OR is_refund IS NULL
               OR (amount > 0) IS FALSE
               OR payment_method NOT IN ('credit_card', 'debit_card', 'cash', 'bank_transfer', 'online_wallet')
               OR (length(payment_code) > 30) IS TRUE OR (length(booking_code) > 20) IS TRUE
               OR (length(payment_method) > 30) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY payment_code ORDER BY rn) = 1
),
op_payments AS (
    SELECT payment_code, booking_code, amount, payment_method, payment_date, is_refund, notes
    FROM first_payments
    WHERE booking_code IN (SELECT booking_code FROM op_bookings)
)
