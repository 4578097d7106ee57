-- uses: message_objects
SELECT *,
    CASE WHEN topic NOT IN ('starter', 'data_status', 'output') THEN 'unknown_topic'
        WHEN message_id IN (SELECT message_id FROM message_objects WHERE document IS NULL)
            THEN 'malformed'
        WHEN id_location IS NULL OR request_time IS NULL THEN 'bad_key'
        WHEN status IS DISTINCT FROM if(topic = 'starter', 'START', 'GREAT') THEN 'bad_status'
        ELSE 'ok' END AS verdict
FROM (
    SELECT message_id, topic, sent_at,
        coalesce(message_key, CASE WHEN json_type(document, '$.id_location') LIKE '%BIGINT'
            THEN try_cast(json_extract(document, '$.id_location') AS BIGINT) END) AS id_location,
        try_cast(regexp_extract(json_extract_string(document, '$.request_time'),
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP
        ) AS request_time,
        CASE WHEN json_type(document, '$.status') = 'VARCHAR'
            THEN json_extract_string(document, '$.status') END AS status,
        CASE WHEN json_type(document, '$.predictions') = 'ARRAY'
            THEN json_array_length(document, '$.predictions')::INT END AS n_predictions
    FROM message_objects
)
