-- The distinct messages, with their payload as JSON if it is one complete object.
SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document
FROM (
    SELECT DISTINCT message_id, topic, sent_at, id_location AS message_key,
        try_cast(try(decode(payload)) AS JSON) AS parsed
    FROM topic_messages
)
