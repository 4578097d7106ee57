-- The day list of each request's first weather document.
SELECT id_location, request_time, doc_id, request_data.localita.previsione_giorno AS days
FROM raw_weather
QUALIFY doc_id = min(doc_id) OVER (PARTITION BY id_location, request_time)
