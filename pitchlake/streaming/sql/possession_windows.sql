-- Time on the ball per five-minute window.
-- uses: distinct_events
SELECT *, possession_seconds / nullif(sum(possession_seconds) OVER (PARTITION BY match_id, period, window_start), 0)
          AS possession_share
FROM (SELECT match_id, period, (floor(minute / 5) * 5)::INTEGER AS window_start, possession_team_id,
             count(*) AS event_count, coalesce(sum(duration), 0) AS possession_seconds
      FROM distinct_events
      WHERE match_id IS NOT NULL AND period IS NOT NULL AND minute IS NOT NULL
      GROUP BY ALL)
