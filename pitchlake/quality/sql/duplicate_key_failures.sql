-- Repeated event ids and repeated pairs of match and player.
-- uses: player_match_totals
SELECT 'stg_events' AS model, event_id, NULL::BIGINT AS match_id, NULL::BIGINT AS player_id, count(*) AS row_count
FROM stg_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'player_match_stats', NULL, match_id, player_id, count(*)
FROM player_match_totals GROUP BY match_id, player_id HAVING count(*) > 1
