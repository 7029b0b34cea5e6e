-- Ten busiest endpoints among recent rows.
SELECT endpoint, count(*) AS request_count FROM request_logs WHERE timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00' AND timestamp >= TIMESTAMPTZ '2026-03-13 00:00:00+00'
GROUP BY endpoint ORDER BY request_count DESC, endpoint ASC NULLS LAST LIMIT 10
