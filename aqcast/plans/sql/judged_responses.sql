-- The distinct responses of the three feeds, with their body as JSON and whether they are usable.
SELECT *, coalesce(json_type(document) = 'OBJECT' AND CASE feed
    WHEN 'traffic' THEN json_type(document, '$.flowSegmentData') = 'OBJECT'
    WHEN 'air' THEN json_type(document, '$.data') = 'ARRAY'
    ELSE true END, false) AS usable
FROM (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM feed_responses
    WHERE feed IN ('air', 'traffic', 'weather')
)
