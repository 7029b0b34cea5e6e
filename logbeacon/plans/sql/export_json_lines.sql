-- The request log read back from its JSON Lines export: every row, unchanged.
SELECT * FROM request_logs
