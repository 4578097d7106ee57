-- uses: weather_series, traffic_series
SELECT id_location, request_time,
    (row_number() OVER (
        PARTITION BY id_location, request_time ORDER BY hour_ts, w.slot) - 1)::INT AS slot,
    hour_ts AS weather_ts, traffic, precip, precip_prob, wind
FROM weather_series w JOIN traffic_series USING (id_location, request_time, hour_ts)
WHERE precip IS NOT NULL AND precip_prob IS NOT NULL AND traffic IS NOT NULL
