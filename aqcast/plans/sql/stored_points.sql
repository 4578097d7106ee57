-- Every finite prediction of every stored forecast, with its hour and its band.
SELECT * EXCLUDE (traffic), date_trunc('hour', request_time) + to_hours(step) AS forecast_ts,
    if(isfinite(traffic[step + 1]), traffic[step + 1], NULL) AS exp_traffic,
    len([l FOR l IN [50, 70, 100, 150, 200] IF aqi > l])::INT AS band
FROM (
    SELECT doc_id, id_location, request_time, exp_traffic AS traffic,
        doc_id = max(doc_id) OVER (PARTITION BY id_location, request_time) AS is_last,
        (generate_subscripts(predictions, 1) - 1)::INT AS step, unnest(predictions) AS aqi
    FROM prior_forecasts
)
WHERE isfinite(aqi)
