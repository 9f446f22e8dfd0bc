-- Revenue, nights and share of all revenue per room type over all booking facts.
SELECT type_name, bookings, total_nights, total_revenue,
       CAST(CAST((2 * rate_cents + bookings) // (2 * bookings) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(14, 2))
           AS avg_nightly_rate,
       CAST(CAST((2 * 1000 * CAST(total_revenue * 100 AS HUGEINT) + CAST(sum(total_revenue) OVER () * 100 AS HUGEINT))
                 // (2 * CAST(sum(total_revenue) OVER () * 100 AS HUGEINT)) AS DECIMAL(30, 0)) * 0.1
            AS DECIMAL(5, 1)) AS revenue_share_pct
FROM (
    SELECT rt.type_name, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(f.nights) AS BIGINT) AS total_nights,
           CAST(sum(f.total_price) AS DECIMAL(22, 2)) AS total_revenue, sum(f.rate_cents) AS rate_cents
    FROM fact_rows f JOIN op_room_types rt ON rt.room_type_code = f.room_type_code
    GROUP BY 1
)
