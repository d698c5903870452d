-- Each team's unbroken runs under one manager.
-- uses: managed_sides, dim_manager
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date, match_id, manager_id) AS place,
           row_number() OVER (PARTITION BY team_id, manager_id ORDER BY match_date, match_id) AS own_place
    FROM managed_sides WHERE manager_id IS NOT NULL AND match_date IS NOT NULL),
spells AS (
    SELECT team_id, manager_id, min(place) AS first_place, min(match_date) AS valid_from, count(*) AS matches
    FROM numbered GROUP BY team_id, manager_id, place - own_place)
SELECT team_id, row_number() OVER team AS spell_number, manager_id, manager_name, valid_from,
       lead(valid_from) OVER team AS valid_to, matches, valid_to IS NULL AS is_current
FROM spells LEFT JOIN dim_manager USING (manager_id)
WINDOW team AS (PARTITION BY team_id ORDER BY first_place)
