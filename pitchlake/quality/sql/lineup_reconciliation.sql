-- The players whose events and team sheets disagree.
-- uses: fact_lineups, distinct_events
SELECT match_id, team_id, player_id, coalesce(events, 0) AS event_count,
       CASE WHEN fielded IS NULL THEN 'not_listed' WHEN fielded THEN 'fielded_without_events'
            ELSE 'unused_with_events' END AS problem
FROM (SELECT match_id, team_id, player_id, count(*) AS events FROM distinct_events GROUP BY ALL)
FULL JOIN (SELECT match_id, team_id, player_id, bool_or(is_starter) AS fielded FROM fact_lineups GROUP BY ALL)
    USING (match_id, team_id, player_id)
WHERE match_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
  AND fielded IS DISTINCT FROM (events IS NOT NULL)
