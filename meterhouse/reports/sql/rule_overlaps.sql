SELECT broken_rules, len(string_split(broken_rules, '|'))::INT AS rule_count, count(*) AS total_trip
FROM monthly
WHERE error_type IS NOT NULL
GROUP BY ALL
