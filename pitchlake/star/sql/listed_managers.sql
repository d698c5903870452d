-- Every manager that a match record lists for either side.
SELECT unnest(home_team.managers) AS manager, landed_at FROM raw_matches
UNION ALL
SELECT unnest(away_team.managers), landed_at FROM raw_matches
