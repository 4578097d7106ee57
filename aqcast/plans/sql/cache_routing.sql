WITH latest AS (
    SELECT id_location, doc_id, request_time FROM prior_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY id_location ORDER BY request_time DESC, doc_id DESC) = 1
)
SELECT request_id, r.id_location, r.request_time,
    CASE WHEN status IS DISTINCT FROM 'START' OR r.id_location IS NULL THEN 'rejected'
        WHEN doc_id IS NULL THEN 'starter'
        ELSE 'output' END AS route,
    doc_id AS source_doc_id,
    f.request_time AS source_request_time,
    epoch_us(r.request_time) - epoch_us(f.request_time) AS age_micros
FROM (SELECT DISTINCT * FROM forecast_requests) r
LEFT JOIN latest f ON f.id_location = r.id_location AND status = 'START'
    AND abs(epoch_us(r.request_time) - epoch_us(f.request_time)) < 1800000000
