-- Season totals and rates. Passing a ratio through its decimal text makes exact halves go away from zero.
-- uses: player_match_stats, match_seasons
WITH totals AS (
    SELECT player_id, player_name, team_id, team_name, season, competition_id,
           count(DISTINCT match_id) AS matches_played, matches_played * 90 AS total_minutes_estimated,
           sum(COLUMNS('^(passes_|dribbles_|progressive_|counterpressures).*'))::BIGINT AS 'total_\0',
           sum(COLUMNS('total_shots|total_goals'))::BIGINT, sum(total_xg) AS total_xg
    FROM player_match_stats LEFT JOIN match_seasons USING (match_id) LEFT JOIN stg_matches USING (match_id)
    GROUP BY player_id, player_name, team_id, team_name, season, competition_id
    HAVING matches_played >= 3),
exact AS (
    SELECT *,
           total_passes_completed / nullif(total_passes_attempted, 0) * 100 AS pass_completion_pct,
           total_goals / nullif(total_shots, 0) * 100 AS shot_conversion_pct,
           total_dribbles_completed / nullif(total_dribbles_attempted, 0) * 100 AS dribble_success_pct,
           COLUMNS('total_(progressive_passes|shots|goals|xg|dribbles_completed|counterpressures)')
               / matches_played AS '\1_per_match',
           total_goals - total_xg AS goals_minus_xg
    FROM totals),
rounded AS (
    SELECT COLUMNS('_id$|_name$|^season$|^matches_played$|^total_'),
           round(COLUMNS('_pct$|_per_match$|^goals_minus_xg$')::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE,
           round((total_xg / nullif(total_shots, 0))::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS xg_per_shot
    FROM exact)
SELECT player_id, player_name, team_id, team_name, season, competition_id, matches_played, total_minutes_estimated,
       total_passes_attempted, total_passes_completed, pass_completion_pct, total_progressive_passes,
       progressive_passes_per_match, total_shots, total_goals, total_xg, goals_minus_xg, shots_per_match,
       goals_per_match, xg_per_match, shot_conversion_pct, xg_per_shot, total_dribbles_attempted,
       total_dribbles_completed, dribble_success_pct, dribbles_completed_per_match, total_counterpressures,
       counterpressures_per_match
FROM rounded
