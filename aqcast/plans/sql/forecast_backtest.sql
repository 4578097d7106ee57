-- uses: scored_steps
SELECT step, count(*) AS n_pairs, count(DISTINCT id_location) AS n_cities, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    avg(abs(seed - observed)) AS baseline_mae
FROM scored_steps
GROUP BY step
