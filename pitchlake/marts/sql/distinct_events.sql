-- Each staged event once.
-- uses: stg_events, dim_event_type
SELECT e.*, t.event_type_name, count(*) AS copies
FROM stg_events e LEFT JOIN dim_event_type t ON e.event_type_sk = t.event_type_sk
GROUP BY ALL
