-- uses: ready_requests, align_by_position
WITH RECURSIVE steps AS (
    SELECT id_location, request_time, 0 AS step, seed AS aqi, scenario::INT AS scenario,
        [0e0, 7.5e0, 15e0][scenario // 9 + 1] AS beta_traffic,
        [0e0, -5e-2, -1e-1][scenario // 3 % 3 + 1] AS beta_rain,
        [-5e-2, -1e-1, -2e-1][scenario % 3 + 1] AS beta_wind
    FROM ready_requests SEMI JOIN align_by_position USING (id_location, request_time),
        range(27) s(scenario)
    UNION ALL
    SELECT s.* REPLACE (
        step + 1 AS step,
        greatest(1, aqi + traffic * beta_traffic + (precip * precip_prob) * beta_rain
            + wind * beta_wind) AS aqi)
    FROM steps s JOIN align_by_position i
        ON i.id_location = s.id_location AND i.request_time = s.request_time AND slot = step
)
SELECT id_location, scenario, beta_traffic, beta_rain, beta_wind,
    count(DISTINCT request_time) AS n_requests, avg(aqi) AS mean_aqi, max(aqi) AS peak_aqi,
    count(*) FILTER (aqi > 100) AS hours_over_100
FROM steps
WHERE step > 0
GROUP BY ALL
