-- uses: cache_trials
SELECT max_age_minutes, request_time::DATE AS request_date,
    count(*) AS n_requests,
    count(*) FILTER (hit) AS n_hits,
    3 * count(*) FILTER (NOT hit) AS provider_calls,
    avg(age_micros / 1e6) FILTER (hit) AS mean_hit_age_seconds,
    count(*) FILTER (
        date_trunc('hour', request_time) <> date_trunc('hour', source_request_time)) AS n_shifted
FROM cache_trials
GROUP BY ALL
