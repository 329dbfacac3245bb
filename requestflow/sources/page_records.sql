SELECT r.unique_key, try_cast(r.created_date AS TIMESTAMP) AS created_date, r.closed_date, r.agency,
       r.agency_name, r.complaint_type, r.descriptor, r.location_type, r.incident_zip, r.incident_address,
       r.street_name, r.borough, r.status, r.resolution_action_updated_date, r.community_board,
       r.open_data_channel_type, r.latitude, r.longitude,
       page_id, fetch_id, fetched_at, page_offset, CAST(pos AS INTEGER) AS position
FROM (
    SELECT page_id, fetch_id, fetched_at, page_offset, unnest(recs) AS r, generate_subscripts(recs, 1) - 1 AS pos
    FROM (
        SELECT *, from_json(body, '[{"unique_key":"VARCHAR","created_date":"VARCHAR","closed_date":"VARCHAR","agency":"VARCHAR","agency_name":"VARCHAR","complaint_type":"VARCHAR","descriptor":"VARCHAR","location_type":"VARCHAR","incident_zip":"VARCHAR","incident_address":"VARCHAR","street_name":"VARCHAR","borough":"VARCHAR","status":"VARCHAR","resolution_action_updated_date":"VARCHAR","community_board":"VARCHAR","open_data_channel_type":"VARCHAR","latitude":"VARCHAR","longitude":"VARCHAR"}]') AS recs
        FROM request_pages
    )
)
