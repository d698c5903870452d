-- The measures of each player in each match.
-- uses: distinct_events
SELECT match_id, team_id, player_id,
       count(*) FILTER (event_type_name = 'Pass') AS passes_attempted,
       count(*) FILTER (event_type_name = 'Pass' AND is_pass_successful) AS passes_completed,
       count(*) FILTER (event_type_name = 'Shot') AS total_shots,
       sum(coalesce(shot_xg, 0)) AS total_xg,
       count(*) FILTER (is_goal) AS total_goals,
       count(*) FILTER (event_type_name = 'Dribble') AS dribbles_attempted,
       count(*) FILTER (is_dribble_complete) AS dribbles_completed,
       count(*) FILTER (is_pass_successful AND end_location_x - location_x > 10) AS progressive_passes,
       count(*) FILTER (counterpress) AS counterpressures
FROM distinct_events
WHERE player_id IS NOT NULL
GROUP BY ALL
