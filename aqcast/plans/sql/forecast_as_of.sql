-- uses: well_formed_requests
SELECT r.*, doc_id, epoch_us(r.request_time) - epoch_us(f.request_time) AS age_micros,
    coalesce(abs(age_micros) < 1800000000, false) AS fresh
FROM well_formed_requests r
LEFT JOIN prior_forecasts f ON f.id_location = r.id_location AND stored_at <= r.request_time
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY f.request_time DESC, doc_id DESC) = 1
