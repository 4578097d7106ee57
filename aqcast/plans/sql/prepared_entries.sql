-- Every entry of the three prepared documents of each ready request.
-- uses: ready_requests, weather_series, traffic_series, air_series
FROM (
    SELECT id_location, request_time, 'weather' AS feed, slot AS pos, hour_ts,
        strftime(hour_ts, '%Y-%m-%d:%H') AS hour_key, wind AS summed, precip AS reading,
        (precip_prob * precip) * -1e-1 + wind * -5e-1 AS weather_effect
    FROM weather_series
    UNION ALL
    SELECT id_location, request_time, 'traffic', slot, hour_ts,
        strftime(hour_ts, '%Y-%m-%d:%H'), traffic, traffic, NULL
    FROM traffic_series
    UNION ALL
    SELECT id_location, request_time, 'air', pos, hour_ts, hour_key, aqi, aqi, NULL FROM air_series
) SEMI JOIN ready_requests USING (id_location, request_time)
