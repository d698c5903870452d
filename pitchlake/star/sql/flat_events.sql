-- Every event, flattened, with its type and subtype ids.
-- uses: typed_events
SELECT id AS event_id, match_id, team.id AS team_id, player.id AS player_id, possession AS possession_id,
       possession_team.id AS possession_team_id, period, minute, second, timestamp,
       play_pattern.id AS play_pattern_id, duration,
       CASE WHEN type_id IS NOT NULL THEN kind_number END AS event_type_sk,
       location[1] AS location_x, location[2] AS location_y,
       CASE WHEN pass IS NOT NULL THEN pass.end_location[1] WHEN carry IS NOT NULL THEN carry.end_location[1]
            WHEN shot IS NOT NULL THEN shot.end_location[1] END AS end_location_x,
       CASE WHEN pass IS NOT NULL THEN pass.end_location[2] WHEN carry IS NOT NULL THEN carry.end_location[2]
            WHEN shot IS NOT NULL THEN shot.end_location[2] END AS end_location_y,
       pass.length AS pass_length, pass.angle AS pass_angle, pass.height.name AS pass_height,
       pass.outcome.name AS pass_outcome, pass.recipient.id AS pass_recipient_id,
       carry.end_location[1] AS carry_end_x, carry.end_location[2] AS carry_end_y,
       shot.xg AS shot_xg, shot.outcome.name AS shot_outcome, shot.technique.name AS shot_technique,
       shot.body_part.name AS shot_body_part,
       shot.end_location[1] AS shot_end_location_x, shot.end_location[2] AS shot_end_location_y,
       dribble.outcome.name AS dribble_outcome,
       CASE WHEN foul_committed IS NOT NULL THEN foul_committed.type.name
            WHEN foul_won IS NOT NULL THEN 'Foul Won' END AS foul_type,
       block.deflection AS block_deflection, clearance.body_part.name AS clearance_body_part,
       interception.outcome.name AS interception_outcome, under_pressure, counterpress, off_camera,
       related_events AS related_event_ids, type_id, subtype_id, kind_number
FROM typed_events
