-- Both sides of each match side by side.
-- uses: team_match_stats
SELECT DISTINCT m.match_id, home_team_id, away_team_id, h.total_passes AS home_passes, a.total_passes AS away_passes,
       h.total_pressures AS home_pressures, a.total_pressures AS away_pressures, h.total_team_xg AS home_xg,
       a.total_team_xg AS away_xg, h.possession_pct AS home_possession, a.possession_pct AS away_possession,
       home_passes / nullif(home_passes + away_passes, 0) AS home_pass_share,
       home_pressures / nullif(home_pressures + away_pressures, 0) AS home_pressure_share
FROM stg_matches m
JOIN team_match_stats h ON h.match_id = m.match_id AND h.team_id IS NOT DISTINCT FROM home_team_id
JOIN team_match_stats a ON a.match_id = m.match_id AND a.team_id IS NOT DISTINCT FROM away_team_id
