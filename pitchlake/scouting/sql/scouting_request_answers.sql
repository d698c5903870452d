-- Each request's profile and twins.
-- uses: all_manager_twins
WITH taken AS (
    SELECT request_id, p.team_id, p.season, profile_id, count(matches_played) OVER (PARTITION BY request_id) AS fitting
    FROM (SELECT DISTINCT * FROM scouting_requests) r
    LEFT JOIN manager_profiles p ON r.team_name = p.team_name AND r.season = p.season
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY p.team_id) = 1)
SELECT request_id, CASE fitting WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       t.team_id, profile_id,
       CASE WHEN fitting > 0
            THEN coalesce(list(manager_name ORDER BY rank) FILTER (manager_name IS NOT NULL), []) END AS twins,
       max(similarity_score) FILTER (rank = 1) AS best_score
FROM taken t LEFT JOIN all_manager_twins ON t.team_id IS NOT DISTINCT FROM target_team_id AND t.season = target_season
GROUP BY request_id, fitting, t.team_id, profile_id
