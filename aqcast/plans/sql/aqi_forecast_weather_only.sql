-- uses: weather_series
WITH RECURSIVE effects AS (
    SELECT *, (precip_prob * precip) * -1e-1 + wind * -5e-1 AS effect FROM weather_series
), steps AS (
    SELECT id_location, request_time, 0 AS step, 50::DOUBLE AS aqi, NULL::DOUBLE AS weather_effect
    FROM effects GROUP BY id_location, request_time HAVING count(effect) = count(*)
    UNION ALL
    SELECT s.id_location, s.request_time, step + 1, greatest(1, aqi + effect), effect
    FROM steps s JOIN effects i
        ON i.id_location = s.id_location AND i.request_time = s.request_time AND slot = step
)
FROM steps
