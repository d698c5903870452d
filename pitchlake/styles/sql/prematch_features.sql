-- A team's averages over its earlier match days of the season.
-- uses: team_match_stats, match_seasons
WITH played AS (
    SELECT DISTINCT ON (team_id, match_id) *
    FROM team_match_stats JOIN match_seasons USING (match_id)
    WHERE team_id IS NOT NULL AND match_date IS NOT NULL)
SELECT p.team_id, p.match_id, p.match_date, p.season, count(h.match_id) AS prior_matches,
       avg(h.possession_pct) AS avg_possession, avg(h.total_passes) AS avg_passes,
       avg(h.total_shots) AS avg_shots, avg(h.total_team_xg) AS avg_xg,
       avg(h.total_team_xg / nullif(h.total_shots, 0)) AS avg_shot_quality,
       avg(h.total_pressures / nullif(h.possession_pct, 0)) AS pressing_intensity
FROM played p LEFT JOIN played h ON p.team_id = h.team_id AND p.season = h.season AND h.match_date < p.match_date
GROUP BY ALL
