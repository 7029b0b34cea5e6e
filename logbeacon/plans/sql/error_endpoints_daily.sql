-- Failed requests per endpoint since yesterday.
SELECT endpoint, count(*) AS error_count FROM request_logs WHERE timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00' AND timestamp >= TIMESTAMPTZ '2026-03-13 00:00:00+00' AND status_code >= 400
GROUP BY endpoint ORDER BY error_count DESC
