-- The failures of each declared test.
-- uses: duplicate_key_failures, event_faults, team_match_stats, dim_player
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_events', 'event_id', 'unique', (SELECT count(*) FROM duplicate_key_failures WHERE model = 'stg_events')),
    ('stg_events', 'event_id', 'not_null', (SELECT count(*) FROM event_faults WHERE missing_event_id)),
    ('stg_events', 'match_id', 'not_null', (SELECT count(*) FROM event_faults WHERE missing_match_id)),
    ('stg_events', 'match_id', 'relationships', (SELECT count(*) FROM event_faults WHERE unknown_match)),
    ('stg_events', 'shot_xg', 'accepted_range', (SELECT count(*) FROM event_faults WHERE xg_out_of_range)),
    ('stg_matches', 'match_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_matches GROUP BY match_id HAVING count(match_id) > 1))),
    ('stg_matches', 'match_id', 'not_null', (SELECT count(*) FROM stg_matches WHERE match_id IS NULL)),
    ('stg_matches', 'home_score', 'accepted_range', (SELECT count(*) FROM stg_matches WHERE home_score < 0)),
    ('stg_players', 'player_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_player GROUP BY player_id HAVING count(player_id) > 1))),
    ('stg_players', 'player_id', 'not_null', (SELECT count(*) FROM dim_player WHERE player_id IS NULL)),
    ('player_match_stats', 'match_id,player_id', 'unique_combination',
        (SELECT count(*) FROM duplicate_key_failures WHERE model = 'player_match_stats')),
    ('player_match_stats', 'match_id', 'not_null', (SELECT count(*) FROM player_match_totals WHERE match_id IS NULL)),
    ('player_match_stats', 'total_goals', 'accepted_range',
        (SELECT count(*) FROM player_match_totals WHERE total_goals < 0)),
    ('team_match_stats', 'match_result', 'accepted_values',
        (SELECT count(*) FROM team_match_stats WHERE match_result NOT IN ('Win', 'Loss', 'Draw'))),
    ('team_match_stats', 'possession_pct', 'accepted_range',
        (SELECT count(*) FROM team_match_stats WHERE possession_pct NOT BETWEEN 0 AND 100))
) checks(model, column_name, check_name, failures)
