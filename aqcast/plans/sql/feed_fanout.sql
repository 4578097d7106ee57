-- uses: message_decode, listed_cities, stored_keys
WITH calls AS (
    SELECT DISTINCT id_location, request_time, unnest(['air', 'traffic', 'weather']) AS feed
    FROM message_decode WHERE topic = 'starter' AND verdict = 'ok'
)
SELECT id_location, request_time, feed,
    if(feed = 'weather', NULL, lat) AS lat, if(feed = 'weather', NULL, lon) AS lon,
    if(feed = 'weather', 5, NULL) AS n_days, if(feed = 'weather', 'en', NULL) AS lang,
    count(DISTINCT response_id) AS n_responses, count(DISTINCT doc_id) AS n_documents,
    count(coalesce(response_id, doc_id)) = 0 AS unanswered
FROM calls
JOIN listed_cities USING (id_location)
LEFT JOIN feed_responses USING (id_location, request_time, feed)
LEFT JOIN stored_keys USING (id_location, request_time, feed)
GROUP BY ALL
