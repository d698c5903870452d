-- The latest version of each match.
-- uses: latest_match_versions
SELECT * EXCLUDE (landed_at) FROM latest_match_versions
