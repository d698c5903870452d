-- The ids that point to no dimension row.
-- uses: fact_events, fact_lineups, dim_match, dim_team, dim_player, dim_competition, dim_season
WITH used AS (
    SELECT 'fact_events' AS table_name, match_id, team_id, possession_team_id, player_id, pass_recipient_id
    FROM fact_events
    UNION ALL BY NAME SELECT 'fact_lineups' AS table_name, match_id, team_id FROM fact_lineups
    UNION ALL BY NAME SELECT 'dim_match' AS table_name, competition_id, season_id FROM dim_match)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (UNPIVOT used ON COLUMNS('_id$') INTO NAME column_name VALUE missing_id)
WHERE CASE WHEN column_name = 'match_id' THEN missing_id IN (SELECT match_id FROM dim_match)
           WHEN column_name = 'season_id' THEN missing_id IN (SELECT season_id FROM dim_season)
           WHEN column_name = 'competition_id' THEN missing_id IN (SELECT competition_id FROM dim_competition)
           WHEN column_name LIKE '%team_id' THEN missing_id IN (SELECT team_id FROM dim_team)
           ELSE missing_id IN (SELECT player_id FROM dim_player) END IS NOT TRUE
GROUP BY ALL
