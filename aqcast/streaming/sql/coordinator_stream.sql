-- uses: cache_routing
SELECT * EXCLUDE (source_request_time) FROM cache_routing
