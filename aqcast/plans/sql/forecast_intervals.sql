-- uses: aqi_forecast, scored_steps
WITH residuals AS (
    SELECT step, count(*) AS n, list(observed - aqi ORDER BY observed - aqi) AS ordered
    FROM scored_steps
    WHERE forecast_ts < TIMESTAMP '2024-04-01'
    GROUP BY step
)
SELECT id_location, request_time, step, aqi, coalesce(n, 0) AS n_residuals,
    CASE WHEN n > 0 THEN greatest(1, aqi + ordered[(n + 9) // 10]) END AS lower_aqi,
    CASE WHEN n > 0 THEN greatest(1, aqi + ordered[(9 * n + 9) // 10]) END AS upper_aqi
FROM aqi_forecast LEFT JOIN residuals USING (step)
WHERE step > 0 AND request_time >= TIMESTAMP '2024-04-01'
