-- uses: stored_points, listed_cities
SELECT id_location, request_time, step, forecast_ts, coalesce(city_name, 'Aula 16') AS city_name,
    strftime(timezone('Europe/Rome', timezone('UTC', forecast_ts)), '%-H.00 %-d/%-m/%Y') AS label,
    trunc(aqi)::BIGINT AS aqi_shown,
    ['rgb(51, 164, 251)', 'rgb(101, 207, 15)', 'rgb(231, 215, 68)',
        'rgb(229, 137, 61)', 'rgb(239, 89, 76)', 'rgb(222, 74, 135)'][band + 1] AS colour,
    exp_traffic
FROM stored_points LEFT JOIN listed_cities USING (id_location)
WHERE doc_id IN (
    SELECT last(doc_id ORDER BY request_time, doc_id) FROM prior_forecasts GROUP BY id_location)
