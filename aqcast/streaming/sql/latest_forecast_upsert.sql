SELECT id_location, doc_id, request_time, len(predictions)::INT AS n_values,
    list_max([aqi FOR aqi IN predictions IF isfinite(aqi)]) AS peak_aqi,
    count(*) OVER city AS n_documents
FROM prior_forecasts
WINDOW city AS (PARTITION BY id_location)
QUALIFY row_number() OVER (city ORDER BY request_time DESC, doc_id DESC) = 1
