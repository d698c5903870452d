-- Target and twin on each feature.
-- uses: twin_profiles
SELECT target_team_id, target_season, rank,
       unnest(['Possession', 'Passes', 'Shots', 'xG', 'Pressing', 'Shot Quality', 'Width']) AS feature,
       unnest(target.unscaled) AS target_value, unnest(twin.unscaled) AS twin_value,
       unnest(target.scaled) AS target_scaled, unnest(twin.scaled) AS twin_scaled
FROM twin_profiles
