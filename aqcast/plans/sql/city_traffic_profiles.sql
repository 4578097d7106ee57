-- uses: traffic_sampler_stream
SELECT id_location, if(dayname(hour_ts) = 'Sunday', 'rest', 'working') AS day_type,
    hour(hour_ts)::INT AS hour_of_day, count(*) AS n_readings,
    if(abs(avg(traffic_level)) <= 1e-12, 0, avg(traffic_level)) AS mean_level,
    list(traffic_level ORDER BY traffic_level)[(count(*) + 1) // 2] AS median_level,
    list(traffic_level ORDER BY traffic_level)[(9 * count(*) + 9) // 10] AS p90_level
FROM traffic_sampler_stream
GROUP BY ALL
