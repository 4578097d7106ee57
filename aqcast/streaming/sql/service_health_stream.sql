-- uses: message_decode
SELECT topic, time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(15 * earlier) AS window_start,
    count(*) AS n_messages, count(*) FILTER (verdict = 'ok') AS n_ok,
    count(*) FILTER (verdict = 'malformed') AS n_malformed,
    count(*) FILTER (verdict = 'bad_status') AS n_bad_status,
    n_messages - n_ok >= 3 AND 5 * (n_messages - n_ok) > n_messages AS alarm
FROM message_decode, range(4) quarters(earlier)
GROUP BY topic, window_start
