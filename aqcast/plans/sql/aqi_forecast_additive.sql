-- uses: air_series, align_by_hour
WITH RECURSIVE steps AS (
    SELECT id_location, request_time, 0 AS step, weather_ts AS hour_ts, aqi::DOUBLE AS aqi
    FROM air_series JOIN align_by_hour USING (id_location, request_time)
    WHERE pos = 0 AND slot = 0 AND aqi IS NOT NULL
    UNION ALL
    SELECT s.id_location, s.request_time, slot, weather_ts,
        aqi + traffic + (precip + precip_prob) * -1e-1 + wind * -5e-1
    FROM steps s JOIN align_by_hour i
        ON i.id_location = s.id_location AND i.request_time = s.request_time AND slot = step + 1
    WHERE slot <= 96
)
FROM steps
