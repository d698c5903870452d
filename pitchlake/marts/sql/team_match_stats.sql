-- Each side's result, totals and possession.
-- uses: player_match_totals, match_sides, dim_team
WITH totals AS (
    SELECT match_id, team_id, sum(total_xg) AS xg, sum(total_goals)::BIGINT AS goals,
           sum(passes_completed)::BIGINT AS passes, sum(total_shots)::BIGINT AS shots,
           sum(counterpressures)::BIGINT AS pressures
    FROM player_match_totals GROUP BY ALL),
on_the_ball AS (SELECT match_id, possession_team_id, sum(duration) AS seconds FROM distinct_events GROUP BY ALL),
played AS (SELECT match_id, sum(duration) AS seconds FROM distinct_events GROUP BY ALL)
SELECT s.match_id, s.team_id, match_date, team_name, opponent_team_id,
       CASE WHEN score > opponent_score THEN 'Win' WHEN score = opponent_score THEN 'Draw'
            ELSE 'Loss' END AS match_result,
       own.xg AS total_team_xg, own.goals AS total_team_goals, other.xg AS opponent_xg,
       own.xg - other.xg AS xg_difference, own.passes AS total_passes, own.shots AS total_shots,
       own.pressures AS total_pressures,
       round((coalesce(b.seconds, 0) / nullif(p.seconds, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS possession_pct
FROM match_sides s
LEFT JOIN dim_team t ON s.team_id = t.team_id
LEFT JOIN totals own ON s.match_id = own.match_id AND s.team_id = own.team_id
LEFT JOIN totals other ON s.match_id = other.match_id AND s.opponent_team_id = other.team_id
LEFT JOIN on_the_ball b ON s.match_id = b.match_id AND s.team_id = b.possession_team_id
LEFT JOIN played p ON s.match_id = p.match_id
