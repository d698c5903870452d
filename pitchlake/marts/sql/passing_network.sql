-- Links with more than two completed passes.
-- uses: passing_nodes
SELECT e.match_id, e.team_id, e.player_id AS passer_player_id, e.pass_recipient_id AS recipient_player_id,
       count(*) AS pass_count, a.avg_x AS passer_x, a.avg_y AS passer_y, b.avg_x AS recipient_x,
       b.avg_y AS recipient_y
FROM (FROM distinct_events WHERE is_pass_successful AND pass_recipient_id IS NOT NULL) e
LEFT JOIN passing_nodes a ON a.match_id = e.match_id AND a.player_id = e.player_id
LEFT JOIN passing_nodes b ON b.match_id = e.match_id AND b.player_id = e.pass_recipient_id
GROUP BY ALL
HAVING pass_count > 2
