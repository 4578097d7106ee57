-- uses: stored_points
SELECT id_location, forecast_ts, aqi, step, request_time AS source_request_time, exp_traffic, band,
    count(*) OVER same AS n_forecasts
FROM stored_points
WHERE is_last
WINDOW same AS (PARTITION BY id_location, forecast_ts)
QUALIFY request_time = max(request_time) OVER same
