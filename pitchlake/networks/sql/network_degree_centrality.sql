-- Each player's passes and partners in a match.
-- uses: identified_links
SELECT *, (passes_out + passes_in) / (2 * sum(passes_out) OVER (PARTITION BY match_id, team_id)) AS centrality
FROM (SELECT match_id, team_id, player_id,
             coalesce(sum(pass_count) FILTER (passer_player_id = player_id), 0)::BIGINT AS passes_out,
             coalesce(sum(pass_count) FILTER (recipient_player_id = player_id), 0)::BIGINT AS passes_in,
             count(DISTINCT recipient_player_id) FILTER (passer_player_id = player_id) AS out_degree,
             count(DISTINCT passer_player_id) FILTER (recipient_player_id = player_id) AS in_degree
      FROM (SELECT *, unnest(list_distinct([passer_player_id, recipient_player_id])) AS player_id
            FROM identified_links)
      GROUP BY ALL)
