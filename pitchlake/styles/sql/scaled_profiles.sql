-- The style features as z-scores under the population deviation.
-- uses: team_season_features
WITH filled AS (
    SELECT team_id, season, coalesce(avg_possession, 0) AS z_possession, coalesce(avg_passes, 0) AS z_passes,
           coalesce(avg_shots, 0) AS z_shots, coalesce(avg_xg, 0) AS z_xg,
           coalesce(pressing_intensity, 0) AS z_pressing, coalesce(avg_shot_quality, 0) AS z_shot_quality,
           team_width AS z_width
    FROM team_season_features)
SELECT team_id, season,
       coalesce((COLUMNS('^z_') - avg(COLUMNS('^z_')) OVER ()) / nullif(stddev_pop(COLUMNS('^z_')) OVER (), 0), 0)
FROM filled
