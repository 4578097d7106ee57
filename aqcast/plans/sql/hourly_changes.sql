-- The complete city-hours as traffic t, rain r, wind w and AQI change y.
-- uses: city_hour_facts
SELECT id_location, hour_ts::DATE AS day, traffic_level AS t, precip * precip_prob AS r, wind AS w,
    (next_aqi - aqi)::DOUBLE AS y, 15 * t - 5e-2 * r - 1e-1 * w - y AS default_error
FROM city_hour_facts
WHERE complete
