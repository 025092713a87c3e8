SELECT file_name, file_id, sent AS deliveries, count(broken_rules) AS row_count,
       count(*) FILTER (broken_rules = '') AS valid_trips,
       coalesce(sum(total_amount) FILTER (broken_rules = ''), 0) AS total_revenue
FROM deliveries
LEFT JOIN delivered USING (file_id)
WHERE nth = sent
GROUP BY ALL
