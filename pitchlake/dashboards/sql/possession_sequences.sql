-- Each possession and what the team on the ball did in it.
-- uses: fact_events, dim_event_type
WITH events AS (
    SELECT DISTINCT e.*, event_type_name FROM fact_events e LEFT JOIN dim_event_type USING (event_type_sk)
    WHERE match_id IS NOT NULL AND possession_id IS NOT NULL),
owners AS (
    SELECT match_id, possession_id, possession_team_id AS owner_id
    FROM events WHERE possession_team_id IS NOT NULL
    GROUP BY match_id, possession_id, possession_team_id
    QUALIFY row_number() OVER (PARTITION BY match_id, possession_id ORDER BY count(*) DESC, owner_id) = 1),
summed AS (
    SELECT match_id, possession_id, owner_id AS possession_team_id, count(*) AS event_count,
           coalesce(sum(duration), 0) AS seconds,
           count(*) FILTER (team_id = owner_id AND event_type_name = 'Pass') AS passes,
           count(*) FILTER (team_id = owner_id AND event_type_name = 'Shot') AS shots,
           coalesce(sum(shot_xg) FILTER (team_id = owner_id), 0) AS xg,
           list(location_x ORDER BY period, timestamp, event_id, location_x)
               FILTER (team_id = owner_id AND location_x IS NOT NULL) AS path
    FROM events LEFT JOIN owners USING (match_id, possession_id)
    GROUP BY match_id, possession_id, owner_id)
SELECT * EXCLUDE (path), path[1] AS start_x, path[-1] AS end_x FROM summed
