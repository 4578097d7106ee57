-- uses: air_history_merge
WITH hours AS (
    SELECT id_location,
        unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM air_history_merge
    GROUP BY id_location
), framed AS (
    SELECT h.*, a.aqi::DOUBLE AS aqi_before, b.aqi AS aqi_after,
        date_diff('hour', a.hour_ts, h.hour_ts) AS along,
        date_diff('hour', a.hour_ts, b.hour_ts) AS span
    FROM hours h
    ASOF JOIN air_history_merge a ON a.id_location = h.id_location AND h.hour_ts >= a.hour_ts
    ASOF JOIN air_history_merge b ON b.id_location = h.id_location AND h.hour_ts <= b.hour_ts
)
SELECT id_location, hour_ts,
    CASE WHEN span = 0 THEN aqi_before
        WHEN span <= 7 THEN aqi_before + (aqi_after - aqi_before) * along / span END AS aqi,
    CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 THEN 'filled' ELSE 'missing' END AS origin,
    greatest(span - 1, 0)::INT AS gap_hours
FROM framed
