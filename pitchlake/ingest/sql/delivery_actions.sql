-- What each delivery did to its path.
SELECT delivery_id, file_path,
       CASE WHEN row_number() OVER history = 1 THEN 'new' WHEN content = lag(content) OVER history THEN 'unchanged'
            ELSE 'changed' END AS action,
       lead(delivery_id) OVER history IS NULL AS is_latest, strlen(content) AS size_bytes,
       sha256(content) AS checksum
FROM landing_files
WINDOW history AS (PARTITION BY file_path ORDER BY landed_at, delivery_id)
