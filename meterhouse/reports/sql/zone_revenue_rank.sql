SELECT location_id, borough, "zone", round(exact_revenue, 2)::DECIMAL(18, 2) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC)::INT AS city_rank,
       rank() OVER (PARTITION BY borough ORDER BY total_revenue DESC)::INT AS borough_rank
FROM zone_figures
