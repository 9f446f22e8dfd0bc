-- Live stays split by calendar month; each stay's price split into whole cents
-- by cumulative floor over its nights, so its months add up to the price.
SELECT n.hotel_code, n.month,
       CAST(a.avail AS BIGINT) AS available_room_nights,
       CAST(n.sold AS BIGINT) AS room_nights_sold,
       CAST(CAST(n.cents AS DECIMAL(22, 0)) / 100 AS DECIMAL(22, 2)) AS revenue,
       CAST(CAST((2 * 1000 * n.sold + a.avail) // (2 * a.avail) AS DECIMAL(30, 0)) * 0.1 AS DECIMAL(20, 1))
           AS occupancy_pct,
       CAST(CAST((2 * n.cents + n.sold) // (2 * n.sold) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 2)) AS adr,
       CAST(CAST((2 * n.cents + a.avail) // (2 * a.avail) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 2)) AS revpar
FROM (
    SELECT hotel_code, month, sum(through - before) AS sold,
           sum((cents * through) // stay - (cents * before) // stay) AS cents
    FROM (
        SELECT r.hotel_code, CAST(m.month AS DATE) AS month,
               CAST(b.total_price * 100 AS HUGEINT) AS cents,
               b.check_out_date - b.check_in_date AS stay,
               greatest(b.check_in_date, CAST(m.month AS DATE)) - b.check_in_date AS before,
               least(b.check_out_date, CAST(m.month + INTERVAL 1 MONTH AS DATE)) - b.check_in_date AS through
        FROM op_bookings b
        JOIN op_rooms r ON r.room_id = b.room_id
        CROSS JOIN LATERAL generate_series(CAST(date_trunc('month', b.check_in_date) AS DATE),
                                           CAST(date_trunc('month', b.check_out_date - 1) AS DATE),
                                           INTERVAL 1 MONTH) AS m(month)
        WHERE b.status_code NOT IN ('CANCELLED', 'NO_SHOW')
    )
    GROUP BY 1, 2
) n
JOIN LATERAL (
    SELECT count(*) * date_diff('day', n.month, CAST(n.month + INTERVAL 1 MONTH AS DATE)) AS avail
    FROM op_rooms WHERE is_active AND hotel_code = n.hotel_code
    HAVING count(*) > 0
) a ON true
