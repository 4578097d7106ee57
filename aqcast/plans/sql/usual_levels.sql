-- The profile's level for each weekday and hour, with Thursday as a rest day.
WITH cells AS (
    SELECT day_name, hour_of_day, json_extract(
        CASE WHEN json_valid(hourly_levels) THEN hourly_levels END,
        printf('$."%02d"', hour_of_day)) AS member
    FROM traffic_profile, range(24) hours(hour_of_day), unnest(
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) d(day_name)
    WHERE day_type = if(day_name IN ('Thursday', 'Sunday'), 'festivo', 'feriale')
)
SELECT day_name, hour_of_day, try_cast(member AS DOUBLE) AS usual_level
FROM cells
WHERE json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
