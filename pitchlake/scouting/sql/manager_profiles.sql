-- The style features with manager and labels.
-- uses: team_season_features, team_season_managers
WITH managed AS (
    SELECT f.*, coalesce(m.manager_name, team_name || ' Manager') AS manager_name
    FROM team_season_features f
    LEFT JOIN team_season_managers m ON f.team_id = m.team_id AND f.season IS NOT DISTINCT FROM m.season)
SELECT team_id, season, team_name, manager_name,
       manager_name || ' (' || team_name || ' ' || season || ')' AS profile_id,
       team_name || ' (' || season || ')' AS team_label,
       season || ' @ ' || team_name || ' (' || matches_played || ' matches)' AS display_label,
       matches_played, avg_possession, avg_passes, avg_shots, avg_xg, pressing_intensity, avg_shot_quality,
       team_width
FROM managed
