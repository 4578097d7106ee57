-- uses: message_objects, message_decode, listed_cities
WITH replies AS (
    SELECT id_location, request_time, message_id,
        try_cast(json_extract(document, '$.predictions') AS DOUBLE[]) AS predictions,
        try_cast(json_extract(document, '$.exp_traffic') AS DOUBLE[]) AS traffic
    FROM message_decode m JOIN message_objects USING (message_id)
    WHERE m.topic = 'output' AND verdict = 'ok'
        AND n_predictions BETWEEN 1 AND json_array_length(document, '$.exp_traffic')
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'],
            json_type(document, '$.predictions[*]') || json_type(document, '$.exp_traffic[*]'))
    QUALIFY message_id = min(message_id) OVER (PARTITION BY id_location, request_time)
), steps AS (
    SELECT *, (generate_subscripts(predictions, 1) - 1)::INT AS step, unnest(predictions) AS aqi
    FROM replies
)
SELECT id_location, request_time, step, message_id, coalesce(city_name, 'Aula 16') AS city_name,
    printf('%d.00 %d/%d/%d', (hour(request_time) + step + 2) % 24,
        day(request_time) + (hour(request_time) + step + 2) // 24,
        month(request_time), year(request_time)) AS label,
    trunc(aqi)::BIGINT AS aqi_shown,
    CASE WHEN aqi > 200 THEN 'rgb(222, 74, 135)' WHEN aqi > 150 THEN 'rgb(239, 89, 76)'
        WHEN aqi > 100 THEN 'rgb(229, 137, 61)' WHEN aqi > 70 THEN 'rgb(231, 215, 68)'
        WHEN aqi > 50 THEN 'rgb(101, 207, 15)' ELSE 'rgb(51, 164, 251)' END AS colour,
    traffic[step + 1] AS exp_traffic
FROM steps LEFT JOIN listed_cities USING (id_location)
