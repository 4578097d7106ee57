-- What each request says about each hour for which it has rain figures.
-- uses: weather_series
SELECT *, date_diff('hour', date_trunc('hour', request_time), hour_ts)::INT AS lead_hours
FROM weather_series
WHERE precip IS NOT NULL AND precip_prob IS NOT NULL
QUALIFY slot = min(slot) OVER (PARTITION BY id_location, request_time, hour_ts)
