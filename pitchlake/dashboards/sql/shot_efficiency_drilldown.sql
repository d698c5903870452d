-- Shots with subtotals by competition, season and team.
-- uses: distinct_events, stg_matches
SELECT (3 - grouping(competition_id) - grouping(season_id) - grouping(team_id))::INTEGER AS depth,
       competition_id, season_id, team_id, count(*) AS shots, count(*) FILTER (is_goal) AS goals,
       count(DISTINCT player_id) AS shooters, sum(coalesce(shot_xg, 0)) AS xg, goals / shots AS conversion
FROM distinct_events LEFT JOIN stg_matches USING (match_id)
WHERE event_type_name = 'Shot'
GROUP BY ROLLUP (competition_id, season_id, team_id)
HAVING shots > 0
