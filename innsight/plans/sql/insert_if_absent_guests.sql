-- Later guest rows a plain reload inserts: first valid row per new code, with
-- an email held by no stored guest and no earlier candidate, and a known country.
SELECT guest_code, first_name, last_name, email, phone, date_of_birth, country_code, loyalty_points, registered_at
FROM (
    SELECT * FROM (
        SELECT *, row_number() OVER () AS rn FROM guest_updates
    )
    WHERE NOT (guest_code IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
               OR loyalty_points IS NULL OR registered_at IS NULL
               OR (loyalty_points >= 0) IS FALSE
               OR (length(guest_code) > 20) IS TRUE OR (length(first_name) > 80) IS TRUE
               OR (length(last_name) > 80) IS TRUE OR (length(email) > 100) IS TRUE
               OR (length(phone) > 30) IS TRUE OR (length(country_code) > 2) IS TRUE)
    QUALIFY row_number() OVER (PARTITION BY guest_code ORDER BY rn) = 1
) c
WHERE guest_code NOT IN (SELECT guest_code FROM op_guests)
  AND email NOT IN (SELECT email FROM op_guests)
  AND (country_code IS NULL OR country_code IN (SELECT country_code FROM op_countries))
QUALIFY rn = min(rn) OVER (PARTITION BY email)
