WITH dated AS (
    SELECT pickup_location_id AS location_id, pickup_borough, pickup_zone, total_amount, (
        SELECT revision_id
        FROM zone_revisions
        WHERE LocationID = pickup_location_id AND published_at <= pickup_datetime
        ORDER BY published_at DESC, revision_id DESC
        LIMIT 1
    ) AS revision_id
    FROM trips
)
SELECT location_id, revision_id,
       if(revision_id IS NULL, pickup_borough, r.Borough) AS borough,
       if(revision_id IS NULL, pickup_zone, r."Zone") AS "zone",
       count(*) AS total_trip, sum(total_amount) AS total_revenue
FROM dated
LEFT JOIN zone_revisions r USING (revision_id)
GROUP BY ALL
