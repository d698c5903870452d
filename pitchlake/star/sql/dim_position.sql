-- The latest name of each first listed position, with its group.
-- uses: listed_players
SELECT player.positions[1].position_id AS position_id, player.positions[1].position AS position_name,
       CASE WHEN position_id = 1 THEN 'Goalkeeper'
            WHEN position_id BETWEEN 2 AND 8 THEN 'Defender'
            WHEN position_id = 17 OR position_id BETWEEN 21 AND 25 THEN 'Forward'
            WHEN position_id BETWEEN 9 AND 20 THEN 'Midfielder'
            ELSE 'Unknown' END AS position_group
FROM listed_players
WHERE position_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY landed_at DESC, position_name DESC) = 1
