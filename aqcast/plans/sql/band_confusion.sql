-- uses: scored_steps
WITH pairs AS (
    SELECT step, (step + 23) // 24 AS lead_day,
        len([l FOR l IN [50, 70, 100, 150, 200] IF aqi > l]) AS forecast_band,
        len([l FOR l IN [50, 70, 100, 150, 200] IF observed > l]) AS observed_band
    FROM scored_steps
), cells AS (
    SELECT d::INT AS lead_day, f::INT AS forecast_band, o::INT AS observed_band
    FROM range(1, 5) days(d), range(6) forecast(f), range(6) observed(o)
), counts AS (
    SELECT cells.*, count(step) AS n_pairs
    FROM cells LEFT JOIN pairs USING (lead_day, forecast_band, observed_band)
    GROUP BY ALL
)
SELECT *, n_pairs / nullif(sum(n_pairs) OVER (PARTITION BY lead_day, forecast_band), 0) AS share
FROM counts
