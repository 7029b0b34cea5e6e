-- One row per log_id; copies are identical, so any copy will do.
SELECT DISTINCT ON (log_id) * FROM request_logs ORDER BY log_id
