-- Each player on each team sheet, with the first position held.
-- uses: listed_players
SELECT match_id, team_id, player.player_id AS player_id, player.jersey_number AS shirt_number,
       player.positions[1].position_id AS position_id, player.positions[1].position AS position_name,
       position_id IS NOT NULL AS is_starter
FROM listed_players
