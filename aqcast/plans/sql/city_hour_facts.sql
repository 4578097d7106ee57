-- uses: air_history_merge, weather_history_merge, traffic_sampler_stream
SELECT id_location, hour_ts, aqi, next_aqi, precip, precip_prob, wind, traffic_level,
    next_aqi + precip + precip_prob + wind + traffic_level IS NOT NULL AS complete
FROM air_history_merge
LEFT JOIN (
    SELECT id_location, hour_ts - INTERVAL 1 HOUR AS hour_ts, aqi AS next_aqi
    FROM air_history_merge
) USING (id_location, hour_ts)
LEFT JOIN weather_history_merge USING (id_location, hour_ts)
LEFT JOIN traffic_sampler_stream USING (id_location, hour_ts)
