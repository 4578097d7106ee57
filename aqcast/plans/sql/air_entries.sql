-- Every entry of every air document, with its position and its hour.
SELECT * EXCLUDE (entry), unnest(entry),
    CASE WHEN regexp_full_match(entry.datetime, '\d{4}-\d\d-\d\d:([01]?\d|2[0-3])')
        THEN try_strptime(entry.datetime, '%Y-%m-%d:%H') END AS hour_ts
FROM (
    SELECT doc_id, id_location, request_time,
        doc_id = min(doc_id) OVER (PARTITION BY id_location, request_time) AS is_first,
        (generate_subscripts(request_data, 1) - 1)::INT AS pos, unnest(request_data) AS entry
    FROM raw_air
)
