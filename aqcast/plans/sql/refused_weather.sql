-- The requests whose first weather document has a null list or an entry without hour or wind.
-- uses: first_weather, weather_flatten
SELECT id_location, request_time FROM first_weather
WHERE days IS NULL OR list_bool_or([d.previsione_oraria IS NULL FOR d IN days])
UNION
SELECT id_location, request_time FROM weather_flatten WHERE hour_ts IS NULL OR wind IS NULL
