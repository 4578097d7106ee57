-- uses: message_decode, forecast_readiness, aqi_forecast
SELECT id_location, request_time,
    if(verdict = 'ready', 'published', coalesce(verdict, 'missing_feed')) AS outcome,
    nullif(count(step), 0)::INT AS n_values, arg_min(aqi, step) AS seed_aqi,
    arg_max(aqi, step) AS final_aqi, max(aqi) AS peak_aqi,
    sum(aqi ORDER BY step) AS aqi_sum, sum(exp_traffic ORDER BY step) AS traffic_sum
FROM (
    SELECT DISTINCT id_location, request_time FROM message_decode
    WHERE topic = 'data_status' AND verdict = 'ok'
)
LEFT JOIN forecast_readiness USING (id_location, request_time)
LEFT JOIN aqi_forecast USING (id_location, request_time)
GROUP BY ALL
