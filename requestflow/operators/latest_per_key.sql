SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor,
       location_type, incident_zip, incident_address, street_name, borough, status,
       resolution_action_updated_date, community_board, open_data_channel_type, latitude, longitude
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY unique_key
        ORDER BY created_date DESC NULLS LAST,
                 try_cast(resolution_action_updated_date AS TIMESTAMP) DESC NULLS LAST,
                 try_cast(closed_date AS TIMESTAMP) DESC NULLS LAST,
                 agency DESC NULLS LAST, agency_name DESC NULLS LAST, complaint_type DESC NULLS LAST,
                 descriptor DESC NULLS LAST, location_type DESC NULLS LAST, incident_zip DESC NULLS LAST,
                 incident_address DESC NULLS LAST, street_name DESC NULLS LAST, borough DESC NULLS LAST,
                 status DESC NULLS LAST, community_board DESC NULLS LAST,
                 open_data_channel_type DESC NULLS LAST, latitude DESC NULLS LAST,
                 longitude DESC NULLS LAST, created_year DESC NULLS LAST, created_month DESC NULLS LAST
    ) AS copy_rank
    FROM service_requests
)
WHERE copy_rank = 1
