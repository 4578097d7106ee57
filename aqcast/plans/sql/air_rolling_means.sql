-- uses: air_history_merge
SELECT id_location, hour_ts,
    avg(o3) OVER (city RANGE INTERVAL 7 HOUR PRECEDING) AS o3_8h,
    avg(pm10) OVER (city RANGE INTERVAL 23 HOUR PRECEDING) AS pm10_24h,
    avg(pm25) OVER (city RANGE INTERVAL 23 HOUR PRECEDING) AS pm25_24h,
    avg(aqi) OVER (city RANGE INTERVAL 71 HOUR PRECEDING) AS aqi_72h,
    max(aqi) OVER (city RANGE INTERVAL 71 HOUR PRECEDING) AS max_aqi_72h,
    (count(*) OVER (city RANGE INTERVAL 71 HOUR PRECEDING))::INT AS n_72h
FROM air_history_merge
WINDOW city AS (PARTITION BY id_location ORDER BY hour_ts)
