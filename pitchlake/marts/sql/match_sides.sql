-- Each match from the point of view of both sides.
-- uses: stg_matches
SELECT match_id, competition_id, season_id, match_date, 'home' AS side, home_team_id AS team_id,
       away_team_id AS opponent_team_id, home_score AS score, away_score AS opponent_score
FROM stg_matches
UNION ALL
SELECT match_id, competition_id, season_id, match_date, 'away', away_team_id, home_team_id, away_score, home_score
FROM stg_matches
