-- uses: air_history_merge, stored_points
WITH episodes AS (
    SELECT id_location, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts,
        count(*)::INT AS n_hours, max(aqi) AS peak_aqi
    FROM (
        SELECT *,
            hour_ts - to_hours(row_number() OVER (PARTITION BY id_location ORDER BY hour_ts)) AS run
        FROM air_history_merge WHERE aqi > 100
    )
    GROUP BY id_location, run
)
SELECT e.*, count(DISTINCT request_time) AS n_warnings, min(request_time) AS first_warning_time
FROM episodes e
LEFT JOIN (FROM stored_points WHERE is_last AND aqi > 100) p ON p.id_location = e.id_location
    AND request_time < start_ts AND forecast_ts BETWEEN start_ts AND end_ts
GROUP BY ALL
