-- Every entry of every team sheet.
SELECT match_id, team_id, unnest(lineup) AS player, landed_at FROM raw_lineups
