-- The latest listing of each season id.
SELECT season_id, season_name, competition_id
FROM raw_competitions
QUALIFY row_number() OVER (
    PARTITION BY season_id ORDER BY landed_at DESC, season_name DESC, competition_id DESC) = 1
