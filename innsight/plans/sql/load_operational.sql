-- Row counts of the ten operational tables after a first load.
SELECT 'countries' AS table_name, count(*) AS row_count FROM op_countries
UNION ALL SELECT 'cities', count(*) FROM op_cities
UNION ALL SELECT 'hotel_categories', count(*) FROM op_hotel_categories
UNION ALL SELECT 'hotels', count(*) FROM op_hotels
UNION ALL SELECT 'room_types', count(*) FROM op_room_types
UNION ALL SELECT 'rooms', count(*) FROM op_rooms
UNION ALL SELECT 'guests', count(*) FROM op_guests
UNION ALL SELECT 'booking_statuses', count(*) FROM op_booking_statuses
UNION ALL SELECT 'bookings', count(*) FROM op_bookings
UNION ALL SELECT 'payments', count(*) FROM op_payments
