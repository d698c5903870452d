-- Matches with a real date and the winner.
-- uses: dim_match
SELECT match_id, season_id, competition_id,
       CASE WHEN regexp_full_match(m.match_date, '\d{4}-\d\d-\d\d') AND m.match_date >= '0001'
            THEN try_cast(m.match_date AS DATE) END AS match_date,
       home_team_id, away_team_id, home_score, away_score,
       CASE WHEN home_score > away_score THEN home_team_id
            WHEN away_score > home_score THEN away_team_id END AS winner_team_id
FROM dim_match m
