-- uses: cache_trials
SELECT * EXCLUDE (max_age_minutes) FROM cache_trials WHERE max_age_minutes = 30
