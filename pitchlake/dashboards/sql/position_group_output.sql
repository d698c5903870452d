-- Each position group's output per team-season.
-- uses: player_match_totals, fact_lineups, dim_position, match_seasons
SELECT team_id, season, coalesce(p.position_group, 'Unknown') AS position_group, count(*) AS appearances,
       count(DISTINCT player_id) AS players, sum(passes_completed)::BIGINT AS passes_completed,
       sum(total_goals)::BIGINT AS total_goals, sum(total_xg) AS total_xg,
       sum(counterpressures)::BIGINT AS counterpressures
FROM player_match_totals
LEFT JOIN (SELECT match_id, team_id, player_id, min(position_id) AS position_id FROM fact_lineups GROUP BY ALL)
    USING (match_id, team_id, player_id)
LEFT JOIN dim_position p USING (position_id)
LEFT JOIN match_seasons USING (match_id)
GROUP BY ALL
