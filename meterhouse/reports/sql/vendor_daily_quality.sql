WITH outcomes AS (
    SELECT vendor_id, pickup_date, error_type, count(*) AS n, count(error_type) AS rejects,
           list_position([
               'Null Datetime', 'Invalid Datetime Order', 'Null LocationID', 'Orphan LocationID',
               'Null Metric Value', 'Invalid Passenger Count', 'Negative Fare Amount',
               'Negative Trip Distance', 'Negative Total Amount', 'Negative Tip Amount'
           ], error_type) AS priority
    FROM monthly
    GROUP BY ALL
)
SELECT vendor_id, pickup_date, sum(n)::BIGINT AS total_trip, sum(rejects)::BIGINT AS rejected_trips,
       sum(rejects) / sum(n) AS reject_rate,
       first(error_type ORDER BY rejects DESC, priority) AS top_error_type
FROM outcomes
GROUP BY ALL
