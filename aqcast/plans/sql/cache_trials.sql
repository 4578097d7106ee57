-- Every accepted request with the miss that serves it, under each cache lifetime.
-- uses: accepted_requests
WITH RECURSIVE trials AS (
    SELECT *, unnest([5, 15, 30, 60, 120, 360]) AS max_age_minutes FROM accepted_requests
), misses AS (
    SELECT id_location, max_age_minutes, min(request_time) AS missed_at FROM trials GROUP BY ALL
    UNION ALL
    SELECT id_location, max_age_minutes, min(request_time)
    FROM misses JOIN trials USING (id_location, max_age_minutes)
    WHERE request_time >= missed_at + to_minutes(max_age_minutes)
    GROUP BY ALL
)
SELECT t.*, request_time > missed_at AS hit, missed_at AS source_request_time,
    epoch_us(request_time) - epoch_us(missed_at) AS age_micros
FROM trials t
ASOF JOIN misses m ON t.id_location = m.id_location AND t.max_age_minutes = m.max_age_minutes
    AND request_time >= missed_at
