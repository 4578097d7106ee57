-- The first usable response of each request and feed.
-- uses: judged_responses
FROM judged_responses
WHERE usable
QUALIFY response_id = min(response_id) OVER (PARTITION BY id_location, request_time, feed)
