-- The player-match totals with date and names.
-- uses: player_match_totals, stg_matches, dim_player, dim_team
SELECT s.match_id, s.team_id, s.player_id, match_date, player_name, team_name,
       s.* EXCLUDE (match_id, team_id, player_id)
FROM player_match_totals s
LEFT JOIN stg_matches m ON s.match_id = m.match_id
LEFT JOIN dim_player p ON s.player_id = p.player_id
LEFT JOIN dim_team t ON s.team_id = t.team_id
