SELECT page_id, CAST(pos AS INTEGER) AS position, r.unique_key,
       CASE WHEN r.unique_key IS NULL OR trim(r.unique_key) = '' THEN 'missing_key'
            WHEN r.created_date IS NULL THEN 'missing_created'
            WHEN NOT regexp_full_match(r.created_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
                 OR try_cast(r.created_date AS TIMESTAMP) IS NULL THEN 'bad_created'
            WHEN r.closed_date IS NOT NULL
                 AND (NOT regexp_full_match(r.closed_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
                      OR try_cast(r.closed_date AS TIMESTAMP) IS NULL) THEN 'bad_closed'
            WHEN r.resolution_action_updated_date IS NOT NULL
                 AND (NOT regexp_full_match(r.resolution_action_updated_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
                      OR try_cast(r.resolution_action_updated_date AS TIMESTAMP) IS NULL) THEN 'bad_updated'
            WHEN (r.latitude IS NOT NULL AND NOT regexp_full_match(r.latitude, '[+-]?(\d+(\.\d*)?|\.\d+)'))
                 OR (r.longitude IS NOT NULL AND NOT regexp_full_match(r.longitude, '[+-]?(\d+(\.\d*)?|\.\d+)'))
                 THEN 'bad_coordinates'
       END AS reason
FROM (
    SELECT page_id, unnest(recs) AS r, generate_subscripts(recs, 1) - 1 AS pos
    FROM (
        SELECT *, from_json(body, '[{"unique_key":"VARCHAR","created_date":"VARCHAR","closed_date":"VARCHAR","resolution_action_updated_date":"VARCHAR","latitude":"VARCHAR","longitude":"VARCHAR"}]') AS recs
        FROM request_pages
    )
)
WHERE reason IS NOT NULL
