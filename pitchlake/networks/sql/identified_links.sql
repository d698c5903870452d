-- The passing links whose match, team and passer are known.
-- uses: passing_network
FROM passing_network WHERE match_id IS NOT NULL AND team_id IS NOT NULL AND passer_player_id IS NOT NULL
