-- uses: stored_keys, refused_weather, weather_series, traffic_series, air_series
WITH counts AS (
    SELECT id_location, request_time,
        count(*) FILTER (feed = 'traffic') AS n_traffic,
        count(*) FILTER (feed = 'air') AS n_air,
        count(*) FILTER (feed = 'weather') AS n_weather
    FROM stored_keys GROUP BY ALL
), weather AS (
    SELECT id_location, request_time, count(*) AS n_slots,
        count(precip + precip_prob) FILTER (slot <= 96) AS n_rain_figures
    FROM weather_series GROUP BY ALL
), traffic AS (
    SELECT id_location, request_time, count(traffic) AS n_levels FROM traffic_series GROUP BY ALL
)
SELECT counts.*,
    CASE WHEN 0 IN (n_traffic, n_air, n_weather) THEN 'missing_feed'
        WHEN refused THEN 'bad_weather'
        WHEN coalesce(n_levels, 0) < 97 THEN 'bad_traffic'
        WHEN aqi IS NULL THEN 'missing_seed'
        WHEN coalesce(n_slots, 0) < 97 THEN 'short_weather'
        WHEN n_rain_figures < 97 THEN 'bad_weather'
        ELSE 'ready' END AS verdict
FROM counts
LEFT JOIN (SELECT *, true AS refused FROM refused_weather) USING (id_location, request_time)
LEFT JOIN weather USING (id_location, request_time)
LEFT JOIN traffic USING (id_location, request_time)
LEFT JOIN (FROM air_series WHERE pos = 0) USING (id_location, request_time)
