-- Every event, flattened.
-- uses: flat_events
SELECT * EXCLUDE (type_id, subtype_id, kind_number) FROM flat_events
