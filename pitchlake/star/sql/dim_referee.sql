-- The latest mention of each referee.
SELECT referee.id AS referee_id, referee.name AS referee_name, referee.country.name AS country
FROM raw_matches
WHERE referee.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY referee_id ORDER BY landed_at DESC, referee_name DESC, country DESC) = 1
