-- uses: well_formed_requests
SELECT id_location, count(*) AS est_requests, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM well_formed_requests
GROUP BY id_location
QUALIFY est_requests * 1000 >= n_total
