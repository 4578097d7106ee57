-- uses: traffic_sampler_stream
WITH gaps AS (
    SELECT id_location, hour_ts + INTERVAL 1 HOUR AS gap_start,
        lead(hour_ts) OVER (PARTITION BY id_location ORDER BY hour_ts) - INTERVAL 1 HOUR AS gap_end
    FROM traffic_sampler_stream
    QUALIFY gap_start <= gap_end
)
SELECT g.*, (date_diff('hour', gap_start, gap_end) + 1)::INT AS n_hours,
    count(DISTINCT sample_id) AS n_invalid
FROM gaps g
LEFT JOIN traffic_samples s ON s.id_location = g.id_location
    AND date_trunc('hour', request_time) BETWEEN gap_start AND gap_end
GROUP BY ALL
