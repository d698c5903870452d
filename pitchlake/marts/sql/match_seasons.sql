-- The August-to-July season of each match.
-- uses: stg_matches
SELECT match_id, year(match_date - INTERVAL 7 MONTH) || '/' || year(match_date + INTERVAL 5 MONTH) AS season
FROM stg_matches
