-- uses: community_board_summary
SELECT * FROM community_board_summary ORDER BY median_response_time ASC NULLS LAST, community_board ASC
