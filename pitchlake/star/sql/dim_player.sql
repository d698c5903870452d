-- The latest mention of each player.
-- uses: listed_players
SELECT player.player_id AS player_id, player.player_name AS player_name, player.player_nickname AS nickname,
       player.country.name AS country, NULL::VARCHAR AS birth_date, NULL::VARCHAR AS role,
       NULL::VARCHAR AS footedness, NULL::INTEGER AS height, NULL::INTEGER AS weight
FROM listed_players
QUALIFY row_number() OVER (
    PARTITION BY player_id ORDER BY landed_at DESC, player_name DESC, nickname DESC, country DESC) = 1
