-- How often each optional column is filled per event type.
-- uses: fact_events, dim_event_type
WITH flags AS (
    SELECT event_type_name,
           COLUMNS(e.* EXCLUDE (event_id, match_id, team_id, player_id, possession_id, possession_team_id, period,
                                minute, second, timestamp, play_pattern_id, duration, event_type_sk)) IS NOT NULL
    FROM fact_events e LEFT JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk)
SELECT event_type_name, column_name, count(*) AS event_rows, count(*) FILTER (filled) AS filled_rows,
       filled_rows / event_rows AS filled_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (event_type_name)) INTO NAME column_name VALUE filled)
GROUP BY event_type_name, column_name
