-- Every event with the four reasons for quarantine.
-- uses: stg_matches
SELECT id AS event_id, e.match_id, shot.xg AS shot_xg, id IS NULL AS missing_event_id,
       e.match_id IS NULL AS missing_match_id, e.match_id IS NOT NULL AND m.match_id IS NULL AS unknown_match,
       coalesce(shot.xg NOT BETWEEN 0 AND 1, false) AS xg_out_of_range, landed_at, match_date
FROM raw_events e LEFT JOIN stg_matches m ON e.match_id = m.match_id
