-- The request, feed and id of every raw document.
SELECT id_location, request_time, 'air' AS feed, doc_id, stored_at FROM raw_air
UNION ALL
SELECT id_location, request_time, 'traffic', doc_id, stored_at FROM raw_traffic
UNION ALL
SELECT id_location, request_time, 'weather', doc_id, stored_at FROM raw_weather
