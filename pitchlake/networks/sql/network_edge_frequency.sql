-- Each link over all of a team's matches.
-- uses: identified_links, dim_player
SELECT *, total_passes / matches AS passes_per_match,
       (rank() OVER (PARTITION BY team_id ORDER BY total_passes DESC))::INTEGER AS team_rank
FROM (SELECT team_id, passer_player_id, recipient_player_id, a.player_name AS passer_name,
             b.player_name AS recipient_name, count(DISTINCT match_id) AS matches,
             sum(pass_count)::BIGINT AS total_passes
      FROM identified_links
      LEFT JOIN dim_player a ON a.player_id = passer_player_id
      LEFT JOIN dim_player b ON b.player_id = recipient_player_id
      GROUP BY ALL)
