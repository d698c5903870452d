-- Features as rows, the target and its twins as columns.
-- uses: twin_profiles
WITH ranked AS (
    SELECT target_team_id, target_season, list(twin.scaled ORDER BY rank) AS twins FROM twin_profiles GROUP BY ALL)
SELECT team_id AS target_team_id, season AS target_season,
       unnest(['Possession', 'Passes', 'Shots', 'Xg', 'Pressing Intensity', 'Shot Quality', 'Team Width']) AS feature,
       unnest(scaled) AS target, unnest(twins[1]) AS twin_1, unnest(twins[2]) AS twin_2,
       unnest(twins[3]) AS twin_3, unnest(twins[4]) AS twin_4, unnest(twins[5]) AS twin_5
FROM profile_vectors
LEFT JOIN ranked r ON (team_id, season) IS NOT DISTINCT FROM (r.target_team_id, r.target_season)
WHERE manager_name IS NOT NULL
