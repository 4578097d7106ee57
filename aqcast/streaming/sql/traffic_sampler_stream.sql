-- uses: valid_samples
SELECT id_location, date_trunc('hour', request_time) AS hour_ts,
    first(sample_id ORDER BY request_time, sample_id) AS sample_id,
    first(level ORDER BY request_time, sample_id) AS traffic_level,
    count(*) AS n_samples
FROM valid_samples
GROUP BY ALL
