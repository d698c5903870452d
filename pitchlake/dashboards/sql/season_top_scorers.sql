-- The ten leading scorers of each season.
-- uses: player_season_aggregates
SELECT season,
       (row_number() OVER (PARTITION BY season ORDER BY total_goals DESC, player_id, team_id, competition_id))::INTEGER
           AS rank,
       player_id, player_name, team_id, competition_id, matches_played, total_goals, total_xg, goals_minus_xg
FROM player_season_aggregates
QUALIFY rank <= 10
