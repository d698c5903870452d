-- The weighted edges of each team-season's graph.
-- uses: identified_links, match_seasons
SELECT team_id, season, passer_player_id AS source, recipient_player_id AS target, sum(pass_count)::BIGINT AS weight
FROM identified_links LEFT JOIN match_seasons USING (match_id)
GROUP BY ALL
