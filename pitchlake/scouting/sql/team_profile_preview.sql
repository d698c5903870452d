-- The first twenty feature rows in presentation order.
-- uses: team_season_features
SELECT (row_number() OVER (ORDER BY season DESC NULLS FIRST, team_name, team_id))::INTEGER AS list_position,
       team_id, team_name, season, avg_possession, pressing_intensity, count(*) OVER () AS total_rows
FROM team_season_features
QUALIFY list_position <= 20
