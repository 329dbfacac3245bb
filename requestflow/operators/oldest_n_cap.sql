SELECT * FROM service_requests
WHERE created_date > TIMESTAMP '2026-01-01 00:00:00'
ORDER BY created_date ASC NULLS FIRST, unique_key ASC NULLS FIRST, closed_date ASC NULLS FIRST,
         agency ASC NULLS FIRST, agency_name ASC NULLS FIRST, complaint_type ASC NULLS FIRST,
         descriptor ASC NULLS FIRST, location_type ASC NULLS FIRST, incident_zip ASC NULLS FIRST,
         incident_address ASC NULLS FIRST, street_name ASC NULLS FIRST, borough ASC NULLS FIRST,
         status ASC NULLS FIRST, resolution_action_updated_date ASC NULLS FIRST,
         community_board ASC NULLS FIRST, open_data_channel_type ASC NULLS FIRST,
         latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, created_year ASC NULLS FIRST,
         created_month ASC NULLS FIRST
LIMIT 1000
