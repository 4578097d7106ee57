-- uses: message_decode, listed_cities, stored_keys, judged_responses
WITH judged AS (
    SELECT id_location, request_time,
        CASE WHEN count(DISTINCT s.feed) = 3 THEN 'already_stored'
            WHEN count(n_lines) = 0 THEN 'unknown_location'
            WHEN count(DISTINCT r.feed) < 3 THEN 'missing_feed'
            WHEN count(DISTINCT r.feed) FILTER (usable) < 3 THEN 'bad_body'
            ELSE 'stored' END AS outcome
    FROM message_decode
    LEFT JOIN listed_cities USING (id_location)
    LEFT JOIN stored_keys s USING (id_location, request_time)
    LEFT JOIN judged_responses r USING (id_location, request_time)
    WHERE topic = 'starter' AND verdict = 'ok'
    GROUP BY ALL
)
SELECT judged.*,
    min(response_id) FILTER (outcome = 'stored' AND feed = 'traffic') AS traffic_response_id,
    min(response_id) FILTER (outcome = 'stored' AND feed = 'air') AS air_response_id,
    min(response_id) FILTER (outcome = 'stored' AND feed = 'weather') AS weather_response_id
FROM judged LEFT JOIN (FROM judged_responses WHERE usable) USING (id_location, request_time)
GROUP BY ALL
