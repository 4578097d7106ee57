-- uses: stored_keys
WITH chosen AS (
    FROM stored_keys
    WHERE stored_at <= request_time + INTERVAL 10 MINUTE
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY id_location, request_time, feed)
)
SELECT id_location, request_time,
    max(doc_id) FILTER (feed = 'traffic') AS traffic_doc_id,
    max(doc_id) FILTER (feed = 'air') AS air_doc_id,
    max(doc_id) FILTER (feed = 'weather') AS weather_doc_id,
    concat_ws(',', if(air_doc_id IS NULL, 'air', NULL), if(traffic_doc_id IS NULL, 'traffic', NULL),
        if(weather_doc_id IS NULL, 'weather', NULL)) AS missing_feeds,
    if(count(doc_id) = 3, max(stored_at), NULL) AS ready_at
FROM (SELECT DISTINCT id_location, request_time FROM stored_keys)
LEFT JOIN chosen USING (id_location, request_time)
GROUP BY id_location, request_time
