-- uses: valid_samples, usual_levels
WITH high AS (
    SELECT id_location, request_time, level - usual_level AS excess,
        request_time > lag(request_time) OVER (PARTITION BY id_location ORDER BY request_time)
            + INTERVAL 90 MINUTE AS after_pause
    FROM valid_samples
    JOIN usual_levels ON day_name = dayname(request_time) AND hour_of_day = hour(request_time)
    WHERE level - usual_level > 15e-2
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY id_location ORDER BY request_time) AS spell
    FROM high
)
SELECT id_location, min(request_time) AS start_time, max(request_time) AS end_time,
    count(*) AS n_samples, max(excess) AS max_excess
FROM numbered
GROUP BY id_location, spell
