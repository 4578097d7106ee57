-- uses: weather_reports, weather_history_merge
SELECT early.lead_hours, count(*) AS n_pairs,
    avg(abs(early.wind - late.wind)) AS wind_mae,
    avg(abs(early.precip - late.precip)) AS precip_mae,
    avg(abs(early.precip_prob - late.precip_prob)) AS prob_mae,
    count(*) FILTER ((early.precip > 0) <> (late.precip > 0)) AS n_rain_flips
FROM weather_reports early JOIN weather_history_merge late USING (id_location, hour_ts)
WHERE source_request_time > request_time
GROUP BY ALL
