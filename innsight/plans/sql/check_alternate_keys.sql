-- Alternate-key values held by rows with two or more distinct primary keys.
SELECT 'countries' AS table_name, 'unique:country_name' AS rule, country_name AS value,
       CAST(count(DISTINCT country_code) AS BIGINT) AS keys
FROM countries WHERE country_name IS NOT NULL GROUP BY country_name HAVING count(DISTINCT country_code) >= 2
UNION ALL SELECT 'cities', 'unique:city_name', city_name || '|' || country_code, count(DISTINCT city_code)
FROM cities WHERE city_name IS NOT NULL AND country_code IS NOT NULL GROUP BY city_name, country_code
HAVING count(DISTINCT city_code) >= 2
UNION ALL SELECT 'hotel_categories', 'unique:category_name', category_name, count(DISTINCT category_code)
FROM hotel_categories WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(DISTINCT category_code) >= 2
UNION ALL SELECT 'room_types', 'unique:type_name', type_name, count(DISTINCT room_type_code)
FROM room_types WHERE type_name IS NOT NULL GROUP BY type_name HAVING count(DISTINCT room_type_code) >= 2
UNION ALL SELECT 'rooms', 'unique:hotel_code', hotel_code || '|' || room_number, count(DISTINCT room_id)
FROM rooms WHERE hotel_code IS NOT NULL AND room_number IS NOT NULL GROUP BY hotel_code, room_number
HAVING count(DISTINCT room_id) >= 2
UNION ALL SELECT 'guests', 'unique:email', email, count(DISTINCT guest_code)
FROM guests WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT guest_code) >= 2
UNION ALL SELECT 'booking_statuses', 'unique:status_name', status_name, count(DISTINCT status_code)
FROM booking_statuses WHERE status_name IS NOT NULL GROUP BY status_name HAVING count(DISTINCT status_code) >= 2
