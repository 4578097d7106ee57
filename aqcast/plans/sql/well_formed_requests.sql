-- The distinct requests that have the start status and name a city.
SELECT DISTINCT request_id, id_location, request_time
FROM forecast_requests
WHERE status = 'START' AND id_location IS NOT NULL
