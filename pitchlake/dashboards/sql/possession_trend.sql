-- Possession match by match with its moving and running means.
-- uses: team_match_stats, match_seasons
SELECT team_id, match_id, season, match_date, row_number() OVER so_far AS match_number, possession_pct,
       avg(possession_pct) OVER (so_far ROWS 4 PRECEDING) AS moving_avg,
       avg(possession_pct) OVER so_far AS season_avg_to_date
FROM (SELECT DISTINCT team_id, match_id, match_date, possession_pct FROM team_match_stats)
JOIN match_seasons USING (match_id)
WHERE team_id IS NOT NULL AND match_date IS NOT NULL
WINDOW so_far AS (PARTITION BY team_id, season ORDER BY match_date, match_id)
