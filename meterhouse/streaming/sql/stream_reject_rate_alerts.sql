SELECT vendor_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS total_trip,
       count(error_type) AS rejected_trips, count(error_type) / count(*) AS reject_rate
FROM monthly
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
HAVING total_trip >= 5 AND 2 * rejected_trips > total_trip
