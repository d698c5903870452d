-- The ten nearest other-manager profiles of every named profile, by comparing it with all of them.
-- uses: profile_vectors
SELECT t.team_id AS target_team_id, t.season AS target_season, t.manager_name AS target_manager,
       c.team_id, c.season, c.manager_name, list_distance(t.scaled, c.scaled) AS distance,
       row_number() OVER (PARTITION BY t.team_id, t.season ORDER BY distance, c.team_id, c.season) AS rank
FROM profile_vectors t JOIN profile_vectors c ON t.manager_name IS DISTINCT FROM c.manager_name
WHERE t.manager_name IS NOT NULL
QUALIFY rank <= 10
