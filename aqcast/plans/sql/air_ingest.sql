-- uses: chosen_responses
WITH elements AS (
    SELECT id_location, request_time, response_id,
        (generate_subscripts(json_extract(document, '$.data[*]'), 1) - 1)::INT AS pos,
        unnest(json_extract(document, '$.data[*]')) AS e
    FROM chosen_responses
    WHERE feed = 'air'
), members AS (
    SELECT *, json_extract_string(e, '$.datetime') AS hour_key,
        [CASE WHEN json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN m::DOUBLE END
            FOR m IN json_extract(e, ['$.co', '$.no2', '$.o3', '$.pm10', '$.pm25', '$.so2'])] AS p
    FROM elements
)
SELECT id_location, request_time, pos, response_id,
    CASE WHEN regexp_full_match(hour_key, '\d{4}-\d\d-\d\d:([01]?\d|2[0-3])')
        THEN try_strptime(hour_key, '%Y-%m-%d:%H') END AS hour_ts,
    CASE WHEN json_type(e, '$.aqi') LIKE '%BIGINT'
        THEN try_cast(json_extract(e, '$.aqi') AS INT) END AS aqi,
    p[1] AS co, p[2] AS no2, p[3] AS o3, p[4] AS pm10, p[5] AS pm25, p[6] AS so2
FROM members
