-- Violations and distinct keys per table and rule.
SELECT table_name, rule, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT key) AS BIGINT) AS distinct_keys
FROM all_violations GROUP BY table_name, rule
