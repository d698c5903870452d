-- Match averages and network shape of each team-season with at least five matches.
-- uses: team_match_stats, passing_network, match_seasons
SELECT a.*, coalesce(COLUMNS(n.* EXCLUDE (team_id, season)), 0)
FROM (SELECT team_id, team_name, season, count(DISTINCT match_id) AS matches_played,
             avg(possession_pct) AS avg_possession, avg(total_passes) AS avg_passes,
             avg(total_shots) AS avg_shots, avg(total_team_xg) AS avg_xg, avg(total_pressures) AS avg_pressures,
             avg(total_team_xg / total_shots) FILTER (total_shots != 0) AS avg_shot_quality,
             avg(total_passes / possession_pct) FILTER (possession_pct != 0) AS passing_intensity,
             avg(total_pressures / possession_pct) FILTER (possession_pct != 0) AS pressing_intensity
      FROM team_match_stats JOIN match_seasons USING (match_id)
      GROUP BY ALL) a
LEFT JOIN (SELECT team_id, season, count(DISTINCT passer_player_id) AS unique_passers,
                  avg(pass_count) AS avg_connection_strength, stddev_samp(passer_x) AS team_width,
                  stddev_samp(passer_y) AS team_depth
           FROM passing_network JOIN match_seasons USING (match_id)
           GROUP BY ALL) n ON a.team_id = n.team_id AND a.season = n.season
WHERE matches_played >= 5
