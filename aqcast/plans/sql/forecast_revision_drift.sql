-- uses: stored_points
WITH neighbours AS (
    SELECT *, lag(request_time) OVER (
        PARTITION BY id_location ORDER BY request_time) AS previous_request_time
    FROM (SELECT DISTINCT id_location, request_time FROM prior_forecasts)
    QUALIFY previous_request_time IS NOT NULL
), points AS (
    FROM stored_points WHERE is_last
)
SELECT n.*, count(b.aqi)::INT AS n_shared,
    avg(abs(a.aqi - b.aqi)) AS mean_abs_change, max(abs(a.aqi - b.aqi)) AS max_abs_change,
    (count(*) FILTER (a.band <> b.band))::INT AS n_band_changes
FROM neighbours n
LEFT JOIN points a ON a.id_location = n.id_location AND a.request_time = n.request_time
LEFT JOIN points b ON b.id_location = n.id_location AND b.request_time = previous_request_time
    AND b.forecast_ts = a.forecast_ts
GROUP BY ALL
