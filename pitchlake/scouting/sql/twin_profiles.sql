-- Every twin with the whole profile of its target and its own.
-- uses: all_manager_twins
SELECT w.*, t AS target, c AS twin
FROM all_manager_twins w
JOIN profile_vectors t ON (t.team_id, t.season) IS NOT DISTINCT FROM (w.target_team_id, w.target_season)
JOIN profile_vectors c ON (c.team_id, c.season) IS NOT DISTINCT FROM (w.team_id, w.season)
