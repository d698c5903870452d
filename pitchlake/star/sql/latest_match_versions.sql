-- The latest version of each match, with the time it landed.
SELECT match_id, competition.competition_id AS competition_id, season.season_id AS season_id, match_date,
       kick_off, home_team.home_team_id AS home_team_id, away_team.away_team_id AS away_team_id,
       home_team.managers[1].id AS home_manager_id, away_team.managers[1].id AS away_manager_id,
       stadium.id AS stadium_id, referee.id AS referee_id, home_score, away_score,
       m.competition_stage.name AS competition_stage, landed_at
FROM raw_matches m
QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY landed_at DESC, competition_id DESC, season_id DESC, match_date DESC, kick_off DESC,
             home_team_id DESC, away_team_id DESC, home_manager_id DESC, away_manager_id DESC, stadium_id DESC,
             referee_id DESC, home_score DESC, away_score DESC, m.competition_stage.name DESC) = 1
