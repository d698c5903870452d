-- The events that fail a row-level test.
-- uses: event_faults
SELECT * EXCLUDE (landed_at, match_date)
FROM event_faults
WHERE missing_event_id OR missing_match_id OR unknown_match OR xg_out_of_range
