-- uses: traffic_sampler_stream
SELECT day_type, printf('%02d', hour_of_day) AS hour_text,
    coalesce(avg(traffic_level), 0) AS traffic_level,
    count(id_location) AS n_readings, count(DISTINCT id_location) AS n_cities
FROM (FROM unnest(['feriale', 'festivo']) d(day_type), range(24) h(hour_of_day))
LEFT JOIN traffic_sampler_stream ON hour_of_day = hour(hour_ts)
    AND day_type = if(dayname(hour_ts) = 'Sunday', 'festivo', 'feriale')
GROUP BY ALL
