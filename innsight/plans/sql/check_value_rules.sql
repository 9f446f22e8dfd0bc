-- Raw rows breaking a value rule.
SELECT table_name, rule, key FROM row_rule_violations WHERE rule LIKE 'check:%'
