-- uses: ready_requests, weather_series, traffic_series
SELECT id_location, request_time, slot, w.hour_ts AS weather_ts, traffic, precip, precip_prob, wind
FROM ready_requests
JOIN weather_series w USING (id_location, request_time)
JOIN traffic_series USING (id_location, request_time, slot)
