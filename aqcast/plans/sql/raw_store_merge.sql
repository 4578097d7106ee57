-- uses: judged_responses
WITH offers AS (
    SELECT id_location, request_time, 'air' AS feed, 'stored' AS origin, doc_id AS source_id,
        len(request_data) AS n
    FROM raw_air
    UNION ALL
    SELECT id_location, request_time, 'traffic', 'stored', doc_id, NULL FROM raw_traffic
    UNION ALL
    SELECT id_location, request_time, 'weather', 'stored', doc_id,
        len(request_data.localita.previsione_giorno)
    FROM raw_weather
    UNION ALL
    SELECT id_location, request_time, feed, 'landed', response_id,
        CASE WHEN json_type(entries) = 'ARRAY' THEN json_array_length(entries) END
    FROM (
        SELECT *, json_extract(document, CASE feed
            WHEN 'air' THEN '$.data' WHEN 'weather' THEN '$.localita.previsione_giorno' END
        ) AS entries
        FROM judged_responses WHERE usable
    )
)
SELECT * EXCLUDE (n), n::INT AS n_entries, count(*) OVER same - 1 AS n_dropped
FROM offers
WINDOW same AS (PARTITION BY id_location, request_time, feed)
QUALIFY row_number() OVER (same ORDER BY origin = 'landed', source_id) = 1
