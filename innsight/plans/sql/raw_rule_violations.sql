-- Every (raw row, rule) pair the load rejects: row rules on all raw rows,
-- then the alternate-key and reference rules on the first valid row per key.
row_rule_violations AS (
    SELECT 'countries' AS table_name, r AS rule, CAST(country_code AS VARCHAR) AS key
    FROM raw_countries, UNNEST([
        CASE WHEN country_code IS NULL THEN 'not_null:country_code' END,
        CASE WHEN country_name IS NULL THEN 'not_null:country_name' END,
        CASE WHEN length(country_code) > 2 THEN 'length:country_code' END,
        CASE WHEN length(country_name) > 100 THEN 'length:country_name' END]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'cities', r, CAST(city_code AS VARCHAR)
    FROM raw_cities, UNNEST([
        CASE WHEN city_code IS NULL THEN 'not_null:city_code' END,
        CASE WHEN city_name IS NULL THEN 'not_null:city_name' END,
        CASE WHEN country_code IS NULL THEN 'not_null:country_code' END,
        CASE WHEN length(city_code) > 10 THEN 'length:city_code' END,
        CASE WHEN length(city_name) > 100 THEN 'length:city_name' END,
        CASE WHEN length(country_code) > 2 THEN 'length:country_code' END]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'hotel_categories', r, CAST(category_code AS VARCHAR)
    FROM raw_hotel_categories, UNNEST([
        CASE WHEN category_code IS NULL THEN 'not_null:category_code' END,
        CASE WHEN category_name IS NULL THEN 'not_null:category_name' END,
        CASE WHEN NOT (stars BETWEEN 1 AND 5) THEN 'check:stars' END,
        CASE WHEN length(category_code) > 10 THEN 'length:category_code' END,
        CASE WHEN length(category_name) > 50 THEN 'length:category_name' END]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'hotels', r, CAST(hotel_code AS VARCHAR)
    FROM raw_hotels, UNNEST([
        CASE WHEN hotel_code IS NULL THEN 'not_null:hotel_code' END,
        CASE WHEN hotel_name IS NULL THEN 'not_null:hotel_name' END,
        CASE WHEN city_code IS NULL THEN 'not_null:city_code' END,
        CASE WHEN category_code IS NULL THEN 'not_null:category_code' END,
        CASE WHEN check_in_time IS NULL THEN 'not_null:check_in_time' END,
        CASE WHEN check_out_time IS NULL THEN 'not_null:check_out_time' END,
        CASE WHEN length(hotel_code) > 10 THEN 'length:hotel_code' END,
        CASE WHEN length(hotel_name) > 150 THEN 'length:hotel_name' END,
        CASE WHEN length(city_code) > 10 THEN 'length:city_code' END,
        CASE WHEN length(category_code) > 10 THEN 'length:category_code' END,
        CASE WHEN length(address) > 255 THEN 'length:address' END,
        CASE WHEN length(phone) > 30 THEN 'length:phone' END,
        CASE WHEN length(email) > 100 THEN 'length:email' END,
        CASE WHEN NOT regexp_full_match(check_in_time,
            '([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'type:check_in_time' END,
        CASE WHEN NOT regexp_full_match(check_out_time,
            '([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'type:check_out_time' END
        ]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'room_types', r, CAST(room_type_code AS VARCHAR)
    FROM raw_room_types, UNNEST([
        CASE WHEN room_type_code IS NULL THEN 'not_null:room_type_code' END,
        CASE WHEN type_name IS NULL THEN 'not_null:type_name' END,
        CASE WHEN max_guests IS NULL THEN 'not_null:max_guests' END,
        CASE WHEN NOT (max_guests > 0) THEN 'check:max_guests' END,
        CASE WHEN length(room_type_code) > 10 THEN 'length:room_type_code' END,
        CASE WHEN length(type_name) > 50 THEN 'length:type_name' END]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'rooms', r, CAST(room_id AS VARCHAR)
    FROM raw_rooms, UNNEST([
        CASE WHEN room_id IS NULL THEN 'not_null:room_id' END,
        CASE WHEN hotel_code IS NULL THEN 'not_null:hotel_code' END,
        CASE WHEN room_number IS NULL THEN 'not_null:room_number' END,
        CASE WHEN room_type_code IS NULL THEN 'not_null:room_type_code' END,
        CASE WHEN price_per_night IS NULL THEN 'not_null:price_per_night' END,
        CASE WHEN is_active IS NULL THEN 'not_null:is_active' END,
        CASE WHEN NOT (price_per_night > 0) THEN 'check:price_per_night' END,
        CASE WHEN length(hotel_code) > 10 THEN 'length:hotel_code' END,
        CASE WHEN length(room_number) > 10 THEN 'length:room_number' END,
        CASE WHEN length(room_type_code) > 10 THEN 'length:room_type_code' END]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'guests', r, CAST(guest_code AS VARCHAR)
    FROM raw_guests, UNNEST([
        CASE WHEN guest_code IS NULL THEN 'not_null:guest_code' END,
        CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
        CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
        CASE WHEN email IS NULL THEN 'not_null:email' END,
        CASE WHEN loyalty_points IS NULL THEN 'not_null:loyalty_points' END,
        CASE WHEN registered_at IS NULL THEN 'not_null:registered_at' END,
        CASE WHEN NOT (loyalty_points >= 0) THEN 'check:loyalty_points' END,
        CASE WHEN length(guest_code) > 20 THEN 'length:guest_code' END,
        CASE WHEN length(first_name) > 80 THEN 'length:first_name' END,
        CASE WHEN length(last_name) > 80 THEN 'length:last_name' END,
        CASE WHEN length(email) > 100 THEN 'length:email' END,
        CASE WHEN length(phone) > 30 THEN 'length:phone' END,
        CASE WHEN length(country_code) > 2 THEN 'length:country_code' END]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'booking_statuses', r, CAST(status_code AS VARCHAR)
    FROM raw_booking_statuses, UNNEST([
        CASE WHEN status_code IS NULL THEN 'not_null:status_code' END,
        CASE WHEN status_name IS NULL THEN 'not_null:status_name' END,
        CASE WHEN is_terminal IS NULL THEN 'not_null:is_terminal' END,
        CASE WHEN length(status_code) > 20 THEN 'length:status_code' END,
        CASE WHEN length(status_name) > 50 THEN 'length:status_name' END]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'bookings', r, CAST(booking_code AS VARCHAR)
    FROM raw_bookings, UNNEST([
        CASE WHEN booking_code IS NULL THEN 'not_null:booking_code' END,
        CASE WHEN guest_code IS NULL THEN 'not_null:guest_code' END,
        CASE WHEN room_id IS NULL THEN 'not_null:room_id' END,
        CASE WHEN check_in_date IS NULL THEN 'not_null:check_in_date' END,
        CASE WHEN check_out_date IS NULL THEN 'not_null:check_out_date' END,
        CASE WHEN guests_count IS NULL THEN 'not_null:guests_count' END,
        CASE WHEN total_price IS NULL THEN 'not_null:total_price' END,
        CASE WHEN status_code IS NULL THEN 'not_null:status_code' END,
        CASE WHEN booked_at IS NULL THEN 'not_null:booked_at' END,
        CASE WHEN NOT (guests_count > 0) THEN 'check:guests_count' END,
        CASE WHEN NOT (total_price >= 0) THEN 'check:total_price' END,
        CASE WHEN NOT (check_out_date > check_in_date) THEN 'check:check_out_date' END,
        CASE WHEN length(booking_code) > 20 THEN 'length:booking_code' END,
        CASE WHEN length(guest_code) > 20 THEN 'length:guest_code' END,
        CASE WHEN length(status_code) > 20 THEN 'length:status_code' END]) AS u(r)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'payments', r, CAST(payment_code AS VARCHAR)
    FROM raw_payments, UNNEST([
        CASE WHEN payment_code IS NULL THEN 'not_null:payment_code' END,
        CASE WHEN booking_code IS NULL THEN 'not_null:booking_code' END,
        CASE WHEN amount IS NULL THEN 'not_null:amount' END,
        CASE WHEN payment_method IS NULL THEN 'not_null:payment_method' END,
        CASE WHEN payment_date IS NULL THEN 'not_null:payment_date' END,
        CASE WHEN is_refund IS NULL THEN 'not_null:is_refund' END,
        CASE WHEN NOT (amount > 0) THEN 'check:amount' END,
        CASE WHEN payment_method NOT IN ('credit_card', 'debit_card', 'cash', 'bank_transfer', 'online_wallet')
             THEN 'domain:payment_method' END,
        CASE WHEN length(payment_code) > 30 THEN 'length:payment_code' END,
        CASE WHEN length(booking_code) > 20 THEN 'length:booking_code' END,
        CASE WHEN length(payment_method) > 30 THEN 'length:payment_method' END]) AS u(r)
    WHERE r IS NOT NULL
),
key_rule_violations AS (
    SELECT 'countries' AS table_name, 'unique:country_name' AS rule, country_code AS key FROM first_countries f
    WHERE rn > (SELECT min(rn) FROM first_countries g WHERE g.country_name = f.country_name)
    UNION ALL SELECT 'cities', 'unique:city_name', city_code FROM first_cities f
    WHERE rn > (SELECT min(rn) FROM first_cities g WHERE g.city_name = f.city_name AND g.country_code = f.country_code)
    UNION ALL SELECT 'cities', 'foreign_key:country_code', city_code FROM first_cities
    WHERE country_code NOT IN (SELECT country_code FROM op_countries)
    UNION ALL SELECT 'hotel_categories', 'unique:category_name', category_code FROM first_hotel_categories f
    WHERE rn > (SELECT min(rn) FROM first_hotel_categories g WHERE g.category_name = f.category_name)
    UNION ALL SELECT 'hotels', 'foreign_key:city_code', hotel_code FROM first_hotels
    WHERE city_code NOT IN (SELECT city_code FROM op_cities)
    UNION ALL SELECT 'hotels', 'foreign_key:category_code', hotel_code FROM first_hotels
    WHERE category_code NOT IN (SELECT category_code FROM op_hotel_categories)
    UNION ALL SELECT 'room_types', 'unique:type_name', room_type_code FROM first_room_types f
    WHERE rn > (SELECT min(rn) FROM first_room_types g WHERE g.type_name = f.type_name)
    UNION ALL SELECT 'rooms', 'unique:hotel_code', CAST(room_id AS VARCHAR) FROM first_rooms f
    WHERE rn > (SELECT min(rn) FROM first_rooms g WHERE g.hotel_code = f.hotel_code AND g.room_number = f.room_number)
    UNION ALL SELECT 'rooms', 'foreign_key:hotel_code', CAST(room_id AS VARCHAR) FROM first_rooms
    WHERE hotel_code NOT IN (SELECT hotel_code FROM op_hotels)
    UNION ALL SELECT 'rooms', 'foreign_key:room_type_code', CAST(room_id AS VARCHAR) FROM first_rooms
    WHERE room_type_code NOT IN (SELECT room_type_code FROM op_room_types)
    UNION ALL SELECT 'guests', 'unique:email', guest_code FROM first_guests f
    WHERE rn > (SELECT min(rn) FROM first_guests g WHERE g.email = f.email)
    UNION ALL SELECT 'guests', 'foreign_key:country_code', guest_code FROM first_guests
    WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM op_countries)
    UNION ALL SELECT 'booking_statuses', 'unique:status_name', status_code FROM first_booking_statuses f
    WHERE rn > (SELECT min(rn) FROM first_booking_statuses g WHERE g.status_name = f.status_name)
    UNION ALL SELECT 'bookings', 'foreign_key:guest_code', booking_code FROM first_bookings
    WHERE guest_code NOT IN (SELECT guest_code FROM op_guests)
    UNION ALL SELECT 'bookings', 'foreign_key:room_id', booking_code FROM first_bookings
    WHERE room_id NOT IN (SELECT room_id FROM op_rooms)
    UNION ALL SELECT 'bookings', 'foreign_key:status_code', booking_code FROM first_bookings
    WHERE status_code NOT IN (SELECT status_code FROM op_booking_statuses)
    UNION ALL SELECT 'payments', 'foreign_key:booking_code', payment_code FROM first_payments
    WHERE booking_code NOT IN (SELECT booking_code FROM op_bookings)
),
all_violations AS (
    SELECT * FROM row_rule_violations UNION ALL SELECT * FROM key_rule_violations
)
