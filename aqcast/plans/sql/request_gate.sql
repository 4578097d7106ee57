-- uses: listed_cities
SELECT request_id, r.id_location, request_time,
    CASE WHEN status IS DISTINCT FROM 'START' THEN 'bad_status'
        WHEN c.id_location IS NULL THEN 'unknown_location'
        ELSE 'accepted' END AS verdict,
    city_name, lat, lon
FROM (SELECT DISTINCT * FROM forecast_requests) r
LEFT JOIN listed_cities c ON c.id_location = r.id_location AND status = 'START'
