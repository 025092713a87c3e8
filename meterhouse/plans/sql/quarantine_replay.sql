WITH known AS (
    SELECT location_id FROM zones
    UNION
    SELECT LocationID FROM zone_revisions WHERE LocationID IS NOT NULL
)
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_amount,
       error_type AS old_error_type,
       if(error_type = 'Orphan LocationID'
              AND pickup_location_id IN (FROM known) AND dropoff_location_id IN (FROM known),
          nullif(split_part(broken_rules, '|', 2), ''), error_type) AS new_error_type
FROM monthly
WHERE error_type IS NOT NULL
