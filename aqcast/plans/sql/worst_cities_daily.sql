-- uses: current_outlook, listed_cities
WITH days AS (
    SELECT forecast_ts::DATE AS forecast_date, id_location, max(aqi) AS peak_aqi,
        first(forecast_ts ORDER BY aqi DESC, forecast_ts) AS peak_ts,
        (count(*) FILTER (aqi > 100))::INT AS hours_over_100
    FROM current_outlook
    GROUP BY ALL
)
SELECT forecast_date,
    (row_number() OVER (PARTITION BY forecast_date
        ORDER BY peak_aqi DESC, hours_over_100 DESC, id_location))::INT AS place,
    id_location, city_name, province, peak_aqi, peak_ts, hours_over_100
FROM days LEFT JOIN listed_cities USING (id_location)
QUALIFY place <= 10
