-- Raw child rows whose non-NULL reference names no raw parent row.
SELECT 'cities' AS table_name, 'foreign_key:country_code' AS rule, city_code AS key FROM cities
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries WHERE country_code IS NOT NULL)
UNION ALL SELECT 'hotels', 'foreign_key:city_code', hotel_code FROM hotels
WHERE city_code IS NOT NULL AND city_code NOT IN (SELECT city_code FROM cities WHERE city_code IS NOT NULL)
UNION ALL SELECT 'hotels', 'foreign_key:category_code', hotel_code FROM hotels
WHERE category_code IS NOT NULL
  AND category_code NOT IN (SELECT category_code FROM hotel_categories WHERE category_code IS NOT NULL)
UNION ALL SELECT 'rooms', 'foreign_key:hotel_code', CAST(room_id AS VARCHAR) FROM rooms
WHERE hotel_code IS NOT NULL AND hotel_code NOT IN (SELECT hotel_code FROM hotels WHERE hotel_code IS NOT NULL)
UNION ALL SELECT 'rooms', 'foreign_key:room_type_code', CAST(room_id AS VARCHAR) FROM rooms
WHERE room_type_code IS NOT NULL
  AND room_type_code NOT IN (SELECT room_type_code FROM room_types WHERE room_type_code IS NOT NULL)
UNION ALL SELECT 'guests', 'foreign_key:country_code', guest_code FROM guests
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries WHERE country_code IS NOT NULL)
UNION ALL SELECT 'bookings', 'foreign_key:guest_code', booking_code FROM bookings
WHERE guest_code IS NOT NULL AND guest_code NOT IN (SELECT guest_code FROM guests WHERE guest_code IS NOT NULL)
UNION ALL SELECT 'bookings', 'foreign_key:room_id', booking_code FROM bookings
WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
UNION ALL SELECT 'bookings', 'foreign_key:status_code', booking_code FROM bookings
WHERE status_code IS NOT NULL
  AND status_code NOT IN (SELECT status_code FROM booking_statuses WHERE status_code IS NOT NULL)
UNION ALL SELECT 'payments', 'foreign_key:booking_code', payment_code FROM payments
WHERE booking_code IS NOT NULL
  AND booking_code NOT IN (SELECT booking_code FROM bookings WHERE booking_code IS NOT NULL)
