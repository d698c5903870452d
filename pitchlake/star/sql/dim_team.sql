-- The latest mention of each team.
-- uses: listed_teams
SELECT team_id, team_name, country, team_gender, 'Club' AS type
FROM listed_teams
QUALIFY row_number() OVER (
    PARTITION BY team_id ORDER BY landed_at DESC, team_name DESC, country DESC, team_gender DESC) = 1
