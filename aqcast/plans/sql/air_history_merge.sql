-- uses: air_entries
SELECT id_location, hour_ts, aqi,
    if(isfinite(co), co, NULL) AS co, if(isfinite(no2), no2, NULL) AS no2,
    if(isfinite(o3), o3, NULL) AS o3, if(isfinite(pm10), pm10, NULL) AS pm10,
    if(isfinite(pm25), pm25, NULL) AS pm25, if(isfinite(so2), so2, NULL) AS so2,
    doc_id, count(*) OVER same AS n_reports
FROM air_entries
WHERE aqi IS NOT NULL AND hour_ts IS NOT NULL
WINDOW same AS (PARTITION BY id_location, hour_ts)
QUALIFY row_number() OVER (same ORDER BY request_time DESC, doc_id DESC, pos) = 1
