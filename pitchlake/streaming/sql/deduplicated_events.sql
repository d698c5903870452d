-- Each staged event once, with its type and subtype ids.
-- uses: typed_stg_events
SELECT DISTINCT * EXCLUDE (event_type_sk) FROM typed_stg_events
