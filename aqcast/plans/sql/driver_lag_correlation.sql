-- uses: city_hour_facts
WITH inputs AS (
    SELECT id_location, hour_ts + to_hours(lag_hours) AS hour_ts, lag_hours,
        unnest(['traffic', 'rain', 'wind']) AS driver,
        unnest([traffic_level, precip * precip_prob, wind]) AS x
    FROM city_hour_facts, range(25) l(lag_hours)
), pairs AS (
    SELECT driver, lag_hours, x, next_aqi - aqi AS y
    FROM inputs JOIN city_hour_facts USING (id_location, hour_ts)
    WHERE x IS NOT NULL AND next_aqi IS NOT NULL
)
SELECT driver, lag_hours::INT AS lag_hours, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (FROM unnest(['traffic', 'rain', 'wind']) d(driver), range(25) l(lag_hours))
LEFT JOIN pairs USING (driver, lag_hours)
GROUP BY ALL
