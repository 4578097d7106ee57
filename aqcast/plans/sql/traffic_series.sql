-- uses: usual_levels
WITH speeds AS (
    SELECT id_location, request_time, unnest(request_data) FROM raw_traffic
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY id_location, request_time)
), slots AS (
    SELECT *, date_trunc('hour', request_time) + to_hours(slot) AS hour_ts,
        dayname(hour_ts) AS day_name, hour(hour_ts) AS hour_of_day
    FROM speeds, range(97) s(slot)
    WHERE isfinite(current_speed) AND isfinite(free_flow_speed) AND free_flow_speed <> 0
)
SELECT id_location, request_time, slot::INT AS slot, hour_ts, day_name,
    if(day_name IN ('Thursday', 'Sunday'), 'rest', 'working') AS day_type,
    if(slot = 0, (free_flow_speed - current_speed) / free_flow_speed, usual_level) AS traffic
FROM slots LEFT JOIN usual_levels USING (day_name, hour_of_day)
