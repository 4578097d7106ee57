-- uses: air_entries
WITH reports AS (
    FROM air_entries
    WHERE aqi IS NOT NULL AND hour_ts IS NOT NULL
    QUALIFY pos = min(pos) OVER (PARTITION BY doc_id, hour_ts)
), changes AS (
    SELECT *, aqi IS DISTINCT FROM lag(aqi) OVER (
        PARTITION BY id_location, hour_ts ORDER BY request_time, doc_id) AS changed
    FROM reports
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (
        PARTITION BY id_location, hour_ts ORDER BY request_time, doc_id))::INT AS version_no
    FROM changes
)
SELECT id_location, hour_ts, version_no, aqi, min(request_time) AS valid_from,
    lead(min(request_time)) OVER (
        PARTITION BY id_location, hour_ts ORDER BY version_no) AS valid_to,
    count(*) AS n_reports
FROM numbered
GROUP BY id_location, hour_ts, version_no, aqi
