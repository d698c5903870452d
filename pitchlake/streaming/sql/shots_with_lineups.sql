-- Each shot with the entries of the sheets that landed within 30 days of it.
-- uses: listed_players
SELECT DISTINCT e.id AS event_id, e.match_id, l.team_id, e.player.id AS player_id, e.shot.xg AS shot_xg,
       l.player.jersey_number AS shirt_number, l.player.positions[1].position_id AS position_id
FROM raw_events e
JOIN listed_players l ON l.match_id = e.match_id AND l.team_id = e.team.id AND l.player.player_id = e.player.id
WHERE e.type.name = 'Shot' AND abs(epoch_us(e.landed_at) - epoch_us(l.landed_at)) <= 30 * 86400000000
