-- uses: chosen_responses
SELECT id_location, request_time, response_id,
    speeds[1] AS current_speed, speeds[2] AS free_flow_speed,
    (free_flow_speed - current_speed) / nullif(free_flow_speed, 0) AS traffic_level
FROM (
    SELECT *, [CASE WHEN json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN m::DOUBLE END
        FOR m IN json_extract(
            document, ['$.flowSegmentData.currentSpeed', '$.flowSegmentData.freeFlowSpeed'])
    ] AS speeds
    FROM chosen_responses
    WHERE feed = 'traffic'
)
