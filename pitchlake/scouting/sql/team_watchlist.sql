-- The profiles of the three most requested team names.
-- uses: team_season_features
FROM team_season_features
WHERE team_name IN (SELECT team_name FROM scouting_requests WHERE team_name IS NOT NULL
                    GROUP BY team_name ORDER BY count(DISTINCT request_id) DESC, team_name LIMIT 3)
