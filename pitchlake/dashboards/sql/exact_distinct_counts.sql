-- The true values behind the estimated distinct counts.
-- uses: fact_events, match_seasons
SELECT CASE WHEN grouping(s.season) = 1 THEN 'all' ELSE coalesce(s.season, 'unknown') END AS season,
       count(*) AS event_rows, count(DISTINCT event_id) AS event_ids, count(DISTINCT match_id) AS matches,
       count(DISTINCT player_id) AS players,
       count(DISTINCT player_id || '>' || pass_recipient_id) AS passing_pairs
FROM fact_events LEFT JOIN match_seasons s USING (match_id)
GROUP BY ROLLUP (s.season)
