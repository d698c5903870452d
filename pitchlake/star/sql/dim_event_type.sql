-- Every combination of type and subtype.
-- uses: typed_events
SELECT DISTINCT type_id, type_name AS event_type_name, subtype_id, subtype_name AS event_subtype_name,
       'Action' AS event_category, kind_number AS event_type_sk
FROM typed_events
