-- uses: air_series
WITH RECURSIVE readings AS (
    SELECT id_location, request_time, hour_ts, arg_min(aqi, pos) AS aqi
    FROM air_series WHERE hour_ts IS NOT NULL AND aqi IS NOT NULL
    GROUP BY ALL
), rolled AS (
    SELECT x.id_location, x.request_time, count(y.aqi)::INT AS n_pairs,
        if(regr_sxx(y.aqi, x.aqi) > 0, least(1, greatest(0, regr_slope(y.aqi, x.aqi))), 0) AS slope,
        max(x.hour_ts) AS last_hour, arg_max(x.aqi, x.hour_ts) AS last_aqi,
        regr_avgx(y.aqi, x.aqi) AS mean_x, avg(y.aqi) AS mean_y,
        0 AS step, arg_max(x.aqi, x.hour_ts)::DOUBLE AS v
    FROM readings x
    LEFT JOIN readings y ON y.id_location = x.id_location AND y.request_time = x.request_time
        AND y.hour_ts = x.hour_ts + INTERVAL 1 HOUR
    GROUP BY x.id_location, x.request_time
    HAVING n_pairs > 0
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, greatest(1, mean_y + slope * (v - mean_x)) AS v)
    FROM rolled WHERE step < 96
)
SELECT id_location, request_time, n_pairs, slope, last_hour, last_aqi,
    max(v) FILTER (step = 1) AS aqi_1h, max(v) FILTER (step = 24) AS aqi_24h,
    max(v) FILTER (step = 96) AS aqi_96h
FROM rolled
GROUP BY ALL
