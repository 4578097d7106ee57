-- uses: judged_responses
SELECT feed, request_time::DATE AS request_date, count(*) AS n_responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_http_errors,
    count(*) FILTER (NOT usable) AS n_unusable,
    count(*) FILTER (landed_at > request_time + INTERVAL 60 SECOND) AS n_slow,
    count(*) FILTER (is_first) AS n_requests,
    count(*) FILTER (is_first AND any_usable AND NOT usable) AS n_recovered,
    count(*) FILTER (is_first AND NOT any_usable) AS n_lost
FROM (
    SELECT *, response_id = min(response_id) OVER same AS is_first,
        bool_or(usable) OVER same AS any_usable
    FROM judged_responses
    WINDOW same AS (PARTITION BY id_location, request_time, feed)
)
GROUP BY ALL
