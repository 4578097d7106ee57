-- The requests that can be forecast, with their seed.
-- uses: forecast_readiness, air_series
SELECT id_location, request_time, aqi::DOUBLE AS seed
FROM forecast_readiness JOIN air_series USING (id_location, request_time)
WHERE verdict = 'ready' AND pos = 0
