-- uses: weather_series
SELECT id_location, request_time,
    count(*)::INT AS n_slots,
    (count(*) FILTER (shift > 0))::INT AS n_shifted,
    min(slot) FILTER (shift > 0) AS first_shifted_slot,
    max(shift)::INT AS max_shift_hours,
    (97 - count(DISTINCT hour_ts))::INT AS n_missing,
    (count(*) - count(DISTINCT hour_ts))::INT AS n_repeated
FROM (
    SELECT *, abs(date_diff('hour', date_trunc('hour', request_time), hour_ts) - slot) AS shift
    FROM weather_series
)
GROUP BY ALL
HAVING n_shifted > 0 OR n_slots <> 97
