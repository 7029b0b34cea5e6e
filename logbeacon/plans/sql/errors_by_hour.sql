-- Volume, errors and half-up rounded mean latency per UTC date and hour of recent rows.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour,
       count(*) AS total_requests, count(*) FILTER (WHERE status_code >= 400) AS error_count,
       CASE WHEN count(response_time) > 0 THEN
         ((200 * sum(response_time)::HUGEINT + count(response_time)) // (2 * count(response_time)))::DOUBLE / 100 END AS avg_response_time
FROM request_logs WHERE timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00' AND timestamp >= TIMESTAMPTZ '2026-03-13 00:00:00+00' GROUP BY ALL ORDER BY date DESC, hour DESC
