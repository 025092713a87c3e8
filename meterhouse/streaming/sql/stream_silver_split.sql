SELECT pickup_date, coalesce(error_type, 'Valid') AS outcome, count(*) AS total_trip
FROM monthly
GROUP BY ALL
