-- Every event with its prioritised subtype and a number for its kind. The numbers are not Spark's keys.
SELECT *, e.type.id AS type_id, e.type.name AS type_name,
       coalesce(pass.type.id, shot.type.id, duel.type.id, foul_committed.type.id, goalkeeper.type.id,
                dribble.outcome.id, interception.outcome.id) AS subtype_id,
       coalesce(pass.type.name, shot.type.name, duel.type.name, foul_committed.type.name, goalkeeper.type.name,
                dribble.outcome.name, interception.outcome.name) AS subtype_name,
       dense_rank() OVER (ORDER BY type_id, type_name, subtype_id, subtype_name) AS kind_number
FROM raw_events e
