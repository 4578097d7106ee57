-- uses: ready_requests, align_by_position
WITH RECURSIVE steps AS (
    SELECT id_location, request_time, 0 AS step, seed AS aqi, traffic AS exp_traffic
    FROM ready_requests JOIN align_by_position USING (id_location, request_time)
    WHERE slot = 0
    UNION ALL
    SELECT s.id_location, s.request_time, step + 1,
        greatest(1, aqi + traffic * 15 + (precip * precip_prob) * -5e-2 + wind * -1e-1), traffic
    FROM steps s JOIN align_by_position i
        ON i.id_location = s.id_location AND i.request_time = s.request_time AND slot = step
)
SELECT id_location, request_time, step,
    date_trunc('hour', request_time) + to_hours(step) AS forecast_ts, aqi, exp_traffic
FROM steps
