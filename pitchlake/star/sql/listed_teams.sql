-- Both sides of every match record.
SELECT home_team.home_team_id AS team_id, home_team.home_team_name AS team_name,
       home_team.country.name AS country, home_team.home_team_gender AS team_gender, landed_at
FROM raw_matches
UNION ALL
SELECT away_team.away_team_id, away_team.away_team_name, away_team.country.name, away_team.away_team_gender,
       landed_at
FROM raw_matches
