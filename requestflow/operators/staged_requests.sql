-- uses: latest_per_key
SELECT unique_key, created_date, CAST(closed_date AS TIMESTAMP) AS closed_date, agency, agency_name,
       complaint_type, descriptor, location_type, incident_zip, incident_address, street_name, borough,
       status, CAST(resolution_action_updated_date AS TIMESTAMP) AS resolution_action_updated_date,
       community_board, open_data_channel_type, CAST(latitude AS FLOAT) AS latitude,
       CAST(longitude AS FLOAT) AS longitude
FROM latest_per_key
