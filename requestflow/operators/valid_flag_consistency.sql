-- uses: enriched_requests
SELECT unique_key, response_time FROM enriched_requests WHERE is_response_time_valid AND response_time < 0
