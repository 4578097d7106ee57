-- uses: air_series
SELECT id_location, request_time,
    max(aqi) FILTER (pos = 0) AS seed_aqi,
    max(hour_ts) FILTER (pos = 0) AS seed_hour,
    max(aqi) FILTER (is_newest) AS newest_aqi,
    max(hour_ts) FILTER (is_newest) AS newest_hour,
    date_diff('hour', seed_hour, request_time)::INT AS seed_age_hours
FROM (SELECT DISTINCT id_location, request_time FROM raw_air)
LEFT JOIN air_series USING (id_location, request_time)
GROUP BY id_location, request_time
