-- Raw bookings booked more than a day before the latest booking received earlier.
SELECT booking_code, booked_at,
       CAST(floor(epoch_us(latest_before - booked_at) / 1000000) AS BIGINT) AS lateness_seconds
FROM (
    SELECT booking_code, booked_at,
           max(booked_at) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM raw_bookings WHERE booked_at IS NOT NULL
)
WHERE latest_before - booked_at > INTERVAL 24 HOUR
