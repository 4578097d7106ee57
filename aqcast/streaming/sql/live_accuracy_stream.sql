-- uses: stored_points, air_entries
WITH observations AS (
    SELECT id_location, hour_ts AS forecast_ts, arg_min(aqi, doc_id) AS observed
    FROM air_entries
    WHERE pos = 0 AND aqi IS NOT NULL
    GROUP BY ALL
)
SELECT forecast_ts::DATE AS observed_date, (step + 23) // 24 AS lead_day, count(*) AS n_pairs,
    avg(abs(aqi - observed)) AS mae, max(abs(aqi - observed)) AS max_abs_error
FROM stored_points JOIN observations USING (id_location, forecast_ts)
WHERE step BETWEEN 1 AND 96
GROUP BY ALL
