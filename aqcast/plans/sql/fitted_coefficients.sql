-- The plain fit of all hours, and the penalised fits of each city and of each date's past week,
-- by Gaussian elimination on the normal equations.
-- uses: hourly_changes
WITH members AS (
    SELECT NULL::BIGINT AS city, NULL::DATE AS test_date, 0 AS penalty, t, r, w, y
    FROM hourly_changes
    UNION ALL
    SELECT id_location, NULL, 1, t, r, w, y FROM hourly_changes
    UNION ALL
    SELECT NULL, day + later::INT, 1, t, r, w, y FROM hourly_changes, range(1, 8) l(later)
), equations AS (
    SELECT city, test_date, count(*) AS n,
        sum(t * t) + penalty AS tt, sum(t * r) AS tr, sum(t * w) AS tw,
        sum(r * r) + penalty AS rr, sum(r * w) AS rw, sum(w * w) + penalty AS ww,
        sum(t * y) + 15 * penalty AS ty, sum(r * y) - 5e-2 * penalty AS ry,
        sum(w * y) - 1e-1 * penalty AS wy
    FROM members
    GROUP BY city, test_date, penalty
), eliminated AS (
    SELECT *, rr - tr * tr / tt AS rr1, rw - tr * tw / tt AS rw1, ry - tr * ty / tt AS ry1,
        ww - tw * tw / tt - rw1 * rw1 / rr1 AS ww2, wy - tw * ty / tt - rw1 * ry1 / rr1 AS wy2
    FROM equations
)
SELECT city, test_date, n, wy2 / ww2 AS beta_wind, (ry1 - rw1 * beta_wind) / rr1 AS beta_rain,
    (ty - tr * beta_rain - tw * beta_wind) / tt AS beta_traffic
FROM eliminated
WHERE tt > 0 AND rr1 > 1e-12 * rr AND ww2 > 1e-12 * ww
