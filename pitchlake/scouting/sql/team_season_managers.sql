-- The manager with the most matches in each team-season.
-- uses: managed_sides, dim_manager
WITH tallies AS (
    SELECT team_id, season, manager_id, count(DISTINCT match_id) FILTER (manager_id IS NOT NULL) AS matches_managed
    FROM managed_sides GROUP BY ALL)
SELECT team_id, season, manager_id, manager_name, matches_managed,
       count(manager_id) OVER (PARTITION BY team_id, season) AS managers_used
FROM tallies LEFT JOIN dim_manager USING (manager_id)
QUALIFY row_number() OVER (PARTITION BY team_id, season ORDER BY matches_managed DESC, manager_id) = 1
