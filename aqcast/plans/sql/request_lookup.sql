-- uses: accepted_requests, stored_keys
SELECT id_location, request_time,
    min(doc_id) FILTER (feed = 'air') AS air_doc_id,
    min(doc_id) FILTER (feed = 'traffic') AS traffic_doc_id,
    min(doc_id) FILTER (feed = 'weather') AS weather_doc_id
FROM accepted_requests LEFT JOIN stored_keys USING (id_location, request_time)
GROUP BY ALL
