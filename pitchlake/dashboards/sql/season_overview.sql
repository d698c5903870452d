-- Each team's season in results and totals.
-- uses: team_match_stats, match_seasons
SELECT team_id, season, team_name, count(*) AS matches, count(*) FILTER (match_result = 'Win') AS wins,
       count(*) FILTER (match_result = 'Draw') AS draws, count(*) FILTER (match_result = 'Loss') AS losses,
       sum(total_team_goals)::BIGINT AS goals, sum(total_shots)::BIGINT AS shots, sum(total_team_xg) AS xg,
       sum(xg_difference) AS xg_difference, avg(possession_pct) AS avg_possession,
       shots / nullif(goals, 0) AS shots_per_goal
FROM team_match_stats JOIN match_seasons USING (match_id)
WHERE team_id IS NOT NULL
GROUP BY team_id, season, team_name
