-- The latest mention of each stadium.
SELECT stadium.id AS stadium_id, stadium.name AS stadium_name, stadium.country.name AS country,
       NULL::VARCHAR AS city
FROM raw_matches
WHERE stadium.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stadium_id ORDER BY landed_at DESC, stadium_name DESC, country DESC) = 1
