SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, location_type,
       incident_zip, incident_address, street_name, borough, status, resolution_action_updated_date,
       community_board, open_data_channel_type, latitude, longitude, created_year, created_month
FROM service_requests
