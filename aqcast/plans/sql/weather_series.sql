-- uses: weather_flatten, refused_weather
SELECT id_location, request_time,
    (row_number() OVER (PARTITION BY doc_id ORDER BY day_pos, hour_pos) - 1)::INT AS slot,
    hour_ts, precip, precip_prob, wind
FROM weather_flatten ANTI JOIN refused_weather USING (id_location, request_time)
WHERE date_diff('hour', date_trunc('hour', request_time), hour_ts) BETWEEN 0 AND 96
