-- uses: aqi_forecast, align_by_position
WITH updates AS (
    SELECT f.*, traffic * 15 AS by_traffic, (precip * precip_prob) * -5e-2 AS by_rain,
        wind * -1e-1 AS by_wind, aqi + by_traffic + by_rain + by_wind AS unfloored
    FROM aqi_forecast f JOIN align_by_position i
        ON i.id_location = f.id_location AND i.request_time = f.request_time AND slot = step
)
SELECT id_location, request_time, arg_min(aqi, step) AS seed_aqi,
    greatest(1, arg_max(unfloored, step)) AS final_aqi,
    sum(by_traffic) AS traffic_total, sum(by_rain) AS rain_total, sum(by_wind) AS wind_total,
    sum(greatest(1 - unfloored, 0)) AS floor_total,
    (count(*) FILTER (unfloored < 1))::INT AS n_floored,
    min(step + 1) FILTER (unfloored < 1) AS first_floored_step
FROM updates
GROUP BY ALL
