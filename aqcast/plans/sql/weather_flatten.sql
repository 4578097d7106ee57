-- uses: first_weather
WITH by_day AS (
    SELECT * EXCLUDE (days), generate_subscripts(days, 1) - 1 AS day_pos, unnest(days) AS d
    FROM first_weather
), by_hour AS (
    SELECT * EXCLUDE (d), d.data AS date_text,
        generate_subscripts(d.previsione_oraria, 1) - 1 AS hour_pos,
        unnest(d.previsione_oraria) AS h
    FROM by_day
), texts AS (
    SELECT *, date_text || ':' || h.ora AS hour_key,
        [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN [h.precipitazioni, h.probabilita_prec, h.vento.intensita]] AS numbers
    FROM by_hour
)
SELECT id_location, request_time, day_pos::INT AS day_pos, hour_pos::INT AS hour_pos, doc_id,
    CASE WHEN regexp_full_match(hour_key, '\d{4}-\d\d-\d\d:([01]?\d|2[0-3])')
        THEN try_strptime(hour_key, '%Y-%m-%d:%H') END AS hour_ts,
    numbers[1] AS precip, numbers[2] AS precip_prob, numbers[3] AS wind
FROM texts
