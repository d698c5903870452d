-- Each player's shares of the team's match totals.
-- uses: player_match_totals
SELECT match_id, team_id, player_id,
       passes_completed / nullif(sum(passes_completed) OVER team, 0) AS pass_share,
       total_xg / nullif(sum(total_xg) OVER team, 0) AS xg_share,
       total_goals / nullif(sum(total_goals) OVER team, 0) AS goal_share,
       counterpressures / nullif(sum(counterpressures) OVER team, 0) AS pressure_share,
       (rank() OVER (team ORDER BY passes_completed DESC))::INTEGER AS pass_rank
FROM player_match_totals
WHERE match_id IS NOT NULL AND team_id IS NOT NULL
WINDOW team AS (PARTITION BY match_id, team_id)
