-- uses: ready_requests, align_by_position, city_traffic_profiles, aqi_forecast
WITH RECURSIVE hours AS (
    SELECT i.*, mean_level
    FROM (SELECT *, request_time + to_hours(slot) AS slot_time FROM align_by_position) i
    LEFT JOIN city_traffic_profiles p ON p.id_location = i.id_location AND slot > 0
        AND day_type = if(dayname(slot_time) = 'Sunday', 'rest', 'working')
        AND hour_of_day = hour(slot_time)
), steps AS (
    SELECT id_location, request_time, 0 AS step, seed AS own_aqi, NULL::DOUBLE AS own_level
    FROM ready_requests SEMI JOIN hours USING (id_location, request_time)
    UNION ALL
    SELECT s.id_location, s.request_time, step + 1,
        greatest(1, own_aqi + coalesce(mean_level, traffic) * 15
            + (precip * precip_prob) * -5e-2 + wind * -1e-1),
        mean_level
    FROM steps s JOIN hours i
        ON i.id_location = s.id_location AND i.request_time = s.request_time AND slot = step
)
SELECT id_location, request_time, count(own_level)::INT AS n_own_slots,
    arg_max(own_aqi, step) AS final_aqi, max(own_aqi) AS peak_aqi,
    arg_max(aqi, step) AS shared_final_aqi, max(aqi) AS shared_peak_aqi
FROM steps JOIN aqi_forecast USING (id_location, request_time, step)
GROUP BY ALL
