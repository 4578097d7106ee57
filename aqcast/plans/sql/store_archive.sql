WITH documents AS (
    SELECT 'prior_forecasts' AS store, id_location, request_time, len(predictions) AS n_entries
    FROM prior_forecasts
    UNION ALL SELECT 'raw_air', id_location, request_time, len(request_data) FROM raw_air
    UNION ALL SELECT 'raw_traffic', id_location, request_time, 0 FROM raw_traffic
    UNION ALL
    SELECT 'raw_weather', id_location, request_time, len(request_data.localita.previsione_giorno)
    FROM raw_weather
), latest AS (
    SELECT id_location, max(request_time) AS latest_time FROM prior_forecasts GROUP BY ALL
)
SELECT store,
    if(request_time >= TIMESTAMP '2024-04-01' OR request_time = latest_time, 'live', 'archive') AS tier,
    request_time::DATE AS request_date, count(*) AS n_documents,
    count(DISTINCT (id_location, request_time)) AS n_requests,
    coalesce(sum(n_entries), 0)::BIGINT AS n_entries
FROM documents LEFT JOIN latest USING (id_location)
GROUP BY ALL
