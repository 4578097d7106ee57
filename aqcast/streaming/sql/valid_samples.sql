-- The distinct samples that have a city and usable speeds, with their congestion level.
SELECT DISTINCT sample_id, id_location, request_time,
    (free_flow_speed - current_speed) / free_flow_speed AS level
FROM (SELECT *, unnest(request_data) FROM traffic_samples)
WHERE id_location IS NOT NULL
    AND isfinite(current_speed) AND isfinite(free_flow_speed) AND free_flow_speed <> 0
