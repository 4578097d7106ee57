-- uses: scored_steps, alignment_audit, aqi_forecast_additive, aqi_forecast_weather_only
WITH points AS (
    SELECT id_location, request_time, observed,
        unnest(['live', 'additive', 'weather_only', 'no_change']) AS model,
        unnest([s.aqi, a.aqi, w.aqi, seed]) AS predicted
    FROM scored_steps s
    JOIN aqi_forecast_additive a USING (id_location, request_time, step)
    JOIN aqi_forecast_weather_only w USING (id_location, request_time, step)
    ANTI JOIN alignment_audit USING (id_location, request_time)
    WHERE step <= 96
)
SELECT id_location, model, count(DISTINCT request_time) AS n_requests, count(*) AS n_points,
    avg(abs(predicted - observed)) AS mae, sqrt(avg((predicted - observed) ** 2)) AS rmse
FROM points
GROUP BY ALL
