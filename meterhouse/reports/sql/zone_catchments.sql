WITH RECURSIVE mains AS (
    SELECT location_id, (
        SELECT dropoff_location_id
        FROM trips
        WHERE pickup_location_id = location_id AND dropoff_location_id <> location_id
        GROUP BY dropoff_location_id
        ORDER BY count(*) DESC, dropoff_location_id
        LIMIT 1
    ) AS main_destination_id
    FROM zones
),
links(a, b) AS (
    SELECT location_id, main_destination_id FROM mains WHERE main_destination_id IS NOT NULL
    UNION
    SELECT main_destination_id, location_id FROM mains
),
reach(location_id, other) AS (
    SELECT location_id, location_id FROM mains
    UNION
    SELECT location_id, b FROM reach JOIN links ON a = other
)
SELECT location_id, main_destination_id, min(other) AS catchment_id, count(*) AS catchment_zones
FROM mains
JOIN reach USING (location_id)
GROUP BY ALL
