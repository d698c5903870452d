-- The table of every competition and season.
-- uses: match_sides
SELECT *, (rank() OVER (PARTITION BY competition_id, season_id
                        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC))::INTEGER AS rank
FROM (SELECT competition_id, season_id, team_id, count(*) AS played,
             count(*) FILTER (score > opponent_score) AS wins, count(*) FILTER (score = opponent_score) AS draws,
             count(*) FILTER (score < opponent_score) AS losses, sum(score)::BIGINT AS goals_for,
             sum(opponent_score)::BIGINT AS goals_against, 3 * wins + draws AS points
      FROM match_sides
      WHERE COLUMNS('match_id|team_id|score') IS NOT NULL
      GROUP BY competition_id, season_id, team_id)
