-- Bookings by the first channel row of each; percentages rounded half away from zero.
SELECT sold_through, agency_code, count(DISTINCT guest_code) AS guest_accounts, count(*) AS bookings,
       count(*) FILTER (status_code = 'CANCELLED') AS cancelled,
       CAST(((2000 * count(*) FILTER (status_code = 'CANCELLED') + count(*)) // (2 * count(*))) / 10 AS DECIMAL(4, 1)) AS cancellation_rate_pct,
       CAST(sum(paid) / 100 AS DECIMAL(22, 2)) AS revenue,
       CAST(sign(sum(listed) - sum(paid)) * ((2000 * abs(sum(listed) - sum(paid)) + sum(listed)) // (2 * sum(listed))) / 10 AS DECIMAL(20, 1)) AS discount_pct
FROM (
    SELECT b.guest_code, b.status_code,
           CASE WHEN c.channel IS NULL THEN 'unknown' WHEN lower(trim(c.channel)) = 'agency' THEN 'agency' ELSE 'direct' END AS sold_through,
           CASE WHEN lower(trim(c.channel)) = 'agency' THEN c.agency_code END AS agency_code,
           CASE WHEN b.status_code = 'COMPLETED' THEN CAST(100 * b.total_price AS BIGINT) END AS paid,
           CASE WHEN b.status_code = 'COMPLETED' THEN CAST(100 * r.price_per_night AS BIGINT) * (b.check_out_date - b.check_in_date) END AS listed
    FROM op_bookings b
    JOIN op_rooms r ON r.room_id = b.room_id
    LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER () AS rn FROM booking_channels)
               QUALIFY row_number() OVER (PARTITION BY booking_code ORDER BY rn) = 1) c ON c.booking_code = b.booking_code
)
GROUP BY 1, 2
