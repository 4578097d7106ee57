-- uses: air_entries
SELECT id_location, request_time, pos, datetime AS hour_key, hour_ts, aqi,
    hour_ts IS NOT NULL AND aqi IS NOT NULL AND row_number() OVER (
        PARTITION BY doc_id ORDER BY aqi IS NULL, hour_ts DESC NULLS LAST, pos) = 1 AS is_newest
FROM air_entries
WHERE is_first
