-- Each side's score beside the goals in its events.
-- uses: match_sides, distinct_events
SELECT s.match_id, side, s.team_id, score AS recorded_score,
       count(*) FILTER (is_goal AND e.team_id = s.team_id AND period IS DISTINCT FROM 5) AS event_goals,
       count(*) FILTER (is_goal AND e.team_id = s.team_id AND period = 5) AS shootout_goals,
       CASE WHEN score IS NULL THEN 'no_score' WHEN count(copies) = 0 THEN 'no_events'
            WHEN score = event_goals THEN 'agrees' ELSE 'differs' END AS status
FROM match_sides s LEFT JOIN distinct_events e ON e.match_id = s.match_id
WHERE s.match_id IS NOT NULL
GROUP BY s.match_id, side, s.team_id, score
