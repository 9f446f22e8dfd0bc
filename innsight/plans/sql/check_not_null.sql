-- Raw rows with NULL in a required column.
SELECT table_name, rule, key FROM row_rule_violations WHERE rule LIKE 'not_null:%'
