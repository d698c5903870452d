-- Each event's chain, from the transitive closure of its links.
WITH RECURSIVE nodes AS (SELECT DISTINCT match_id, id FROM raw_events WHERE match_id IS NOT NULL AND id IS NOT NULL),
listed AS (
    SELECT l.* FROM (SELECT match_id, id, unnest(related_events) AS other FROM raw_events WHERE id IS NOT NULL) l
    JOIN nodes n ON n.match_id = l.match_id AND n.id = l.other),
links AS (FROM listed UNION SELECT match_id, other, id FROM listed),
reached AS (
    SELECT match_id, id AS event_id, id FROM nodes
    UNION
    SELECT match_id, event_id, other FROM reached JOIN links USING (match_id, id))
SELECT match_id, event_id, min(id) AS chain_id, count(*) AS chain_size FROM reached GROUP BY ALL
