SELECT pickup_date, total_trip, total_revenue, average_fare, average_distance, average_duration,
       CASE late_trips WHEN 0 THEN 'unchanged' WHEN total_trip THEN 'inserted' ELSE 'updated' END
           AS action
FROM marts
WHERE with_late
