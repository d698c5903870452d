-- The values behind the estimated percentiles of pass length.
-- uses: distinct_events, match_seasons
SELECT team_id, season, list(pass_length ORDER BY pass_length) AS lengths
FROM distinct_events LEFT JOIN match_seasons USING (match_id)
WHERE event_type_name = 'Pass' AND pass_length IS NOT NULL
GROUP BY ALL
