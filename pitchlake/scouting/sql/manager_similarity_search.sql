-- The twins of the latest season of the directory's first manager.
-- uses: twin_profiles, manager_directory
WITH chosen AS (
    SELECT team_id, season FROM manager_profiles JOIN manager_directory USING (manager_name)
    ORDER BY list_position, season DESC, team_id LIMIT 1)
SELECT rank, target.profile_id AS target_profile_id, w.team_id, w.season, twin.team_name AS team_name,
       manager_name, distance, similarity_score, twin.avg_possession AS avg_possession,
       twin.pressing_intensity AS pressing_intensity, twin.avg_xg AS avg_xg,
       target.avg_possession AS target_possession, target.pressing_intensity AS target_pressing,
       target.avg_xg AS target_xg
FROM twin_profiles w JOIN chosen c ON (c.team_id, c.season) IS NOT DISTINCT FROM (target_team_id, target_season)
