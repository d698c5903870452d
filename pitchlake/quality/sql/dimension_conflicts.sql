-- The ids delivered under several names.
-- uses: listed_teams, listed_managers, listed_players
WITH names AS (
    SELECT 'competition' AS entity, competition_id AS entity_id, competition_name AS name FROM raw_competitions
    UNION ALL SELECT 'team', team_id, team_name FROM listed_teams
    UNION ALL SELECT 'manager', manager.id, manager.name FROM listed_managers
    UNION ALL SELECT 'referee', referee.id, referee.name FROM raw_matches
    UNION ALL SELECT 'stadium', stadium.id, stadium.name FROM raw_matches
    UNION ALL SELECT 'player', player.player_id, player.player_name FROM listed_players)
SELECT entity, entity_id, sum(times)::BIGINT AS mentions, count(*) AS spellings,
       first(name ORDER BY times DESC, name) AS commonest_name
FROM (SELECT *, count(*) AS times FROM names WHERE entity_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING spellings > 1
