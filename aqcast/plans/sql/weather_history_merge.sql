-- uses: weather_reports
SELECT id_location, hour_ts, precip, precip_prob, wind, request_time AS source_request_time,
    lead_hours, count(*) OVER same AS n_forecasts
FROM weather_reports
WINDOW same AS (PARTITION BY id_location, hour_ts)
QUALIFY request_time = max(request_time) OVER same
