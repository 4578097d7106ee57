-- uses: prepared_entries
SELECT id_location, request_time, feed, count(*)::INT AS n_entries,
    first(hour_key ORDER BY pos) AS first_key, last(hour_key ORDER BY pos) AS last_key,
    sum(summed ORDER BY pos) AS value_sum
FROM prepared_entries
GROUP BY ALL
