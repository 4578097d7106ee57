-- uses: air_series, weather_series, traffic_series, usual_levels
WITH RECURSIVE weather AS (
    FROM weather_series
    QUALIFY slot = min(slot) OVER (PARTITION BY id_location, request_time, hour_ts)
), hours AS (
    SELECT id_location, request_time, t.slot, precip * (precip_prob / 100) AS rain, wind,
        if(t.slot > 0 AND t.day_name = 'Thursday', usual_level, traffic) AS level
    FROM traffic_series t
    JOIN weather USING (id_location, request_time, hour_ts)
    LEFT JOIN usual_levels u ON u.day_name = 'Monday' AND hour_of_day = hour(hour_ts)
    WHERE t.slot <= 95
    QUALIFY count(level + rain) OVER (PARTITION BY id_location, request_time) = 96
), steps AS (
    SELECT id_location, request_time, 0 AS step, aqi::DOUBLE AS aqi, NULL::DOUBLE AS exp_traffic
    FROM air_series SEMI JOIN hours USING (id_location, request_time)
    WHERE is_newest
    UNION ALL
    SELECT s.id_location, s.request_time, step + 1,
        greatest(1, aqi + level * 15 + rain * -5e-2 + wind * -1e-1), level
    FROM steps s JOIN hours i
        ON i.id_location = s.id_location AND i.request_time = s.request_time AND slot = step
)
SELECT id_location, request_time, step,
    date_trunc('hour', request_time) + to_hours(step) AS forecast_ts, aqi, exp_traffic
FROM steps
WHERE step > 0
