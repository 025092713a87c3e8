SELECT pickup_date, total_trip, total_revenue, average_fare, average_distance, average_duration
FROM daily
