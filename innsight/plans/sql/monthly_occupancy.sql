-- Nights sold per hotel and check-in month against 30 nights per active room.
SELECT h.hotel_name, m.year, m.month_name, m.nights_booked, c.room_count,
       CAST(CAST((2 * 1000 * m.nights_booked + 30 * c.room_count) // (2 * 30 * c.room_count) AS DECIMAL(30, 0)) * 0.1
            AS DECIMAL(24, 1)) AS occupancy_rate_pct
FROM (
    SELECT hotel_code, CAST(year(check_in_date) AS SMALLINT) AS year,
           rpad(strftime(check_in_date, '%B'), 9, ' ') AS month_name,
           CAST(sum(nights) AS BIGINT) AS nights_booked
    FROM fact_rows WHERE status_code IN ('COMPLETED', 'CHECKED_IN')
    GROUP BY 1, 2, 3
) m
JOIN op_hotels h ON h.hotel_code = m.hotel_code
JOIN (SELECT hotel_code, CAST(count(*) AS BIGINT) AS room_count FROM op_rooms WHERE is_active GROUP BY 1) c
  ON c.hotel_code = m.hotel_code
