-- uses: latest_per_key
SELECT * FROM latest_per_key
