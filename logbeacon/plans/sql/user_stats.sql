-- Distinct signed-in users, their sessions and addresses among recent rows.
SELECT count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions, count(DISTINCT ip) AS unique_ips
FROM request_logs WHERE timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00' AND timestamp >= TIMESTAMPTZ '2026-03-13 00:00:00+00' AND user_id IS NOT NULL
