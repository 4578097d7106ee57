WITH arrivals AS (
    SELECT 'forecast_requests' AS source_table, request_id AS id, epoch_us(request_time) AS micros
    FROM forecast_requests
    UNION
    SELECT 'topic_messages', message_id, epoch_us(sent_at) FROM topic_messages
    UNION
    SELECT 'traffic_samples', sample_id, epoch_us(request_time) FROM traffic_samples
), delays AS (
    SELECT source_table, max(micros) OVER (PARTITION BY source_table ORDER BY id) - micros AS delay
    FROM arrivals
), cells AS (
    FROM unnest(['forecast_requests', 'topic_messages', 'traffic_samples']) s(source_table),
        unnest([1, 10, 60, 360, 1440]) w(wait_minutes)
)
SELECT source_table, wait_minutes, count(delay) AS n_rows,
    count(*) FILTER (delay > wait_minutes * 60000000::BIGINT) AS n_late,
    coalesce(max(delay), 0) AS max_delay_micros
FROM cells LEFT JOIN delays USING (source_table)
GROUP BY ALL
