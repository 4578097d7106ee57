-- uses: prepared_entries
SELECT id_location, request_time, feed, pos, hour_ts::DATE AS hour_date,
    strftime(hour_ts, '%H') AS hour_text, dayname(hour_ts) AS day_name, reading, weather_effect
FROM prepared_entries
