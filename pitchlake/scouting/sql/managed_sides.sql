-- Each side of an identified match with its first listed manager.
-- uses: match_sides, match_seasons
SELECT DISTINCT s.match_id, s.match_date, season, team_id,
       CASE side WHEN 'home' THEN home_manager_id ELSE away_manager_id END AS manager_id
FROM match_sides s JOIN dim_match USING (match_id) JOIN match_seasons USING (match_id)
WHERE team_id IS NOT NULL
