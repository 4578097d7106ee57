-- The forecast steps after the seed whose hour was observed.
-- uses: aqi_forecast, ready_requests, air_history_merge
SELECT f.*, seed, o.aqi AS observed, f.aqi - o.aqi AS error
FROM aqi_forecast f
JOIN ready_requests USING (id_location, request_time)
JOIN air_history_merge o ON o.id_location = f.id_location AND hour_ts = forecast_ts
WHERE step > 0
