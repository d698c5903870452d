-- The first five managers among each target's ten nearest profiles.
-- uses: nearest_profiles
WITH per_manager AS (
    SELECT * RENAME (rank AS place) FROM nearest_profiles
    QUALIFY rank = min(rank) OVER (PARTITION BY target_team_id, target_season, manager_name))
SELECT target_team_id, target_season, target_manager,
       (row_number() OVER (PARTITION BY target_team_id, target_season ORDER BY place))::INTEGER AS rank,
       team_id, season, manager_name, distance, 100 / (1 + distance) AS similarity_score
FROM per_manager
QUALIFY rank <= 5
