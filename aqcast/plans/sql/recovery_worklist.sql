-- uses: message_decode, stored_keys
WITH unanswered AS (
    SELECT id_location, request_time, min(sent_at) FILTER (topic = 'starter') AS started_at,
        bool_or(topic = 'data_status') AS acknowledged
    FROM message_decode
    WHERE verdict = 'ok'
    GROUP BY ALL
    HAVING started_at IS NOT NULL AND NOT bool_or(topic = 'output')
), feeds AS (
    SELECT u.*, feed,
        (id_location, request_time, feed) IN (
            SELECT (id_location, request_time, feed) FROM stored_keys) AS is_stored,
        (id_location, request_time, feed) IN (
            SELECT (id_location, request_time, feed) FROM feed_responses WHERE http_status = 200
        ) AS has_landed
    FROM unanswered u, unnest(['air', 'traffic', 'weather']) f(feed)
)
SELECT id_location, request_time, started_at,
    coalesce(string_agg(missing, ',' ORDER BY missing), '') AS missing_feeds,
    CASE WHEN (id_location, request_time) IN (
            SELECT (id_location, request_time) FROM prior_forecasts) THEN 'publish'
        WHEN bool_and(is_stored AND acknowledged) THEN 'forecast'
        WHEN bool_and(is_stored) THEN 'acknowledge'
        WHEN count(missing) = 0 THEN 'ingest'
        ELSE 'fetch' END AS next_action
FROM (SELECT *, if(is_stored OR has_landed, NULL, feed) AS missing FROM feeds)
GROUP BY id_location, request_time, started_at
