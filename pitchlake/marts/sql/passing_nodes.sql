-- Each player's passes and their average starting point.
-- uses: distinct_events
SELECT match_id, team_id, player_id, count(*) AS passes, avg(location_x) AS avg_x, avg(location_y) AS avg_y
FROM distinct_events
WHERE event_type_name = 'Pass'
GROUP BY ALL
