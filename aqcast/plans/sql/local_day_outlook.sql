-- uses: aqi_forecast
SELECT id_location, request_time, local_ts::DATE AS local_date, count(*)::INT AS n_hours,
    min(aqi) AS min_aqi, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
    max(len([l FOR l IN [50, 70, 100, 150, 200] IF aqi > l]))::INT AS worst_band,
    (count(*) FILTER (aqi > 100))::INT AS hours_over_100,
    strftime(first(local_ts ORDER BY aqi DESC, step), '%-H.00 %-d/%-m/%Y') AS peak_label
FROM (
    SELECT *, timezone('Europe/Rome', timezone('UTC', forecast_ts)) AS local_ts FROM aqi_forecast
)
GROUP BY id_location, request_time, local_date
