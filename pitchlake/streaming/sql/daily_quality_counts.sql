-- Faulty and late events per UTC landing day.
-- uses: event_faults
SELECT landed_date, count(*) AS event_rows, count(*) FILTER (missing_event_id) AS missing_event_id,
       count(*) FILTER (missing_match_id) AS missing_match_id, count(*) FILTER (unknown_match) AS unknown_match,
       count(*) FILTER (xg_out_of_range) AS xg_out_of_range,
       count(*) FILTER (landed_date - match_date > 7) AS late_rows
FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_date FROM event_faults)
GROUP BY landed_date
