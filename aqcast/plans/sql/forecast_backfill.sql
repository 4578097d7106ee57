-- uses: forecast_readiness, aqi_forecast
WITH whole AS (
    SELECT DISTINCT id_location, request_time, true AS kept FROM prior_forecasts
    WHERE len(predictions) = 98 AND len([aqi FOR aqi IN predictions IF isfinite(aqi)]) = 98
), sums AS (
    SELECT id_location, request_time, sum(aqi) AS aqi_sum FROM aqi_forecast GROUP BY ALL
)
SELECT request_time::DATE AS request_date, count(*) AS n_requests, count(kept) AS n_kept,
    count(*) FILTER (kept IS NULL AND verdict = 'ready') AS n_added,
    count(*) FILTER (kept IS NULL AND verdict <> 'ready') AS n_rejected,
    coalesce(sum(aqi_sum) FILTER (kept IS NULL), 0) AS added_aqi_sum
FROM forecast_readiness
LEFT JOIN whole USING (id_location, request_time)
LEFT JOIN sums USING (id_location, request_time)
GROUP BY ALL
