-- uses: stored_points
WITH accepted AS (
    SELECT doc_id, id_location, request_time, max(aqi) AS peak_aqi, max(band) AS band
    FROM stored_points
    WHERE step BETWEEN 1 AND 24
    GROUP BY doc_id, id_location, request_time
    QUALIFY coalesce(request_time > max(request_time) OVER (PARTITION BY id_location
        ORDER BY doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT *, lag(band, 1, 0) OVER (PARTITION BY id_location ORDER BY doc_id) AS previous_band,
    if(band > previous_band, 'worse', 'better') AS direction
FROM accepted
QUALIFY band <> previous_band
