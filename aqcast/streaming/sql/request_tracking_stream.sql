-- uses: message_decode
WITH timely AS (
    SELECT *, min(sent_at) FILTER (topic = 'starter' AND verdict = 'ok')
            OVER (PARTITION BY id_location, request_time) AS started_at,
        epoch_us(sent_at) - epoch_us(started_at) AS wait,
        topic = 'data_status' AND verdict IN ('ok', 'bad_status') AS is_ack
    FROM message_decode
    QUALIFY wait BETWEEN 0 AND 120000000
)
SELECT id_location, request_time, started_at, min(wait) FILTER (is_ack) AS ack_micros,
    min(wait) FILTER (topic = 'output' AND verdict = 'ok') AS reply_micros,
    CASE first(verdict ORDER BY wait, message_id) FILTER (is_ack)
        WHEN 'bad_status' THEN 'failed'
        WHEN 'ok' THEN if(reply_micros IS NULL, 'timed_out', 'ok')
        ELSE 'timed_out' END AS outcome
FROM timely
GROUP BY id_location, request_time, started_at
