-- uses: air_history_merge, listed_cities
SELECT CASE WHEN grouping(prov) + grouping(day) = 0 THEN 'province_day'
        WHEN grouping(prov) = 0 THEN 'province'
        WHEN grouping(day) = 0 THEN 'day'
        ELSE 'total' END AS scope,
    coalesce(prov, '*') AS province, coalesce(day, '*') AS day_text,
    count(*) AS n_readings, count(DISTINCT id_location) AS n_cities,
    avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
    count(*) FILTER (aqi > 100) AS hours_over_100, avg(pm25) AS mean_pm25
FROM (
    SELECT id_location, aqi, pm25, coalesce(province, '?') AS prov,
        strftime(hour_ts, '%Y-%m-%d') AS day
    FROM air_history_merge LEFT JOIN listed_cities USING (id_location)
)
GROUP BY CUBE (prov, day)
HAVING count(*) > 0
