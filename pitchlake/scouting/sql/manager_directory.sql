-- The real manager names, or all names if there is no real one.
-- uses: manager_profiles
WITH judged AS (
    SELECT *, regexp_matches(manager_name, '[^\pZ\x{09}-\x{0D}\x{85}]')
              AND NOT ends_with(manager_name, ' Manager') AS is_real
    FROM manager_profiles WHERE manager_name IS NOT NULL)
SELECT manager_name, row_number() OVER (ORDER BY manager_name) AS list_position, count(*) AS profiles,
       max(season) AS latest_season
FROM judged
WHERE is_real OR NOT (SELECT bool_or(is_real) FROM judged)
GROUP BY manager_name
