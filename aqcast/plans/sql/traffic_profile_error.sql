-- uses: traffic_series, traffic_sampler_stream
SELECT day_name, hour(hour_ts)::INT AS hour_of_day, count(*) AS n_pairs,
    avg(traffic) AS mean_projected,
    if(abs(avg(traffic_level)) <= 1e-12, 0, avg(traffic_level)) AS mean_observed,
    avg(abs(traffic - traffic_level)) AS mae
FROM traffic_series JOIN traffic_sampler_stream USING (id_location, hour_ts)
WHERE slot > 0 AND traffic IS NOT NULL
GROUP BY ALL
