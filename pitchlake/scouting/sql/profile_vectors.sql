-- Each profile with its features as lists, unscaled and standardised.
-- uses: manager_profiles, scaled_profiles
SELECT p.*,
       [avg_possession, avg_passes, avg_shots, avg_xg, pressing_intensity, avg_shot_quality, team_width] AS unscaled,
       [z_possession, z_passes, z_shots, z_xg, z_pressing, z_shot_quality, z_width] AS scaled
FROM manager_profiles p
JOIN scaled_profiles z ON (p.team_id, p.season) IS NOT DISTINCT FROM (z.team_id, z.season)
