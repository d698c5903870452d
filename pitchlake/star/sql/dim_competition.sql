-- The latest listing of each competition.
SELECT competition_id, competition_name, country_name AS country, competition_gender, competition_youth,
       competition_international
FROM raw_competitions
QUALIFY row_number() OVER (
    PARTITION BY competition_id
    ORDER BY landed_at DESC, competition_name DESC, country_name DESC, competition_gender DESC,
             competition_youth DESC, competition_international DESC) = 1
