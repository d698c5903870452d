-- The staged columns of every event.
-- uses: typed_stg_events
SELECT * EXCLUDE (type_id, subtype_id) FROM typed_stg_events
