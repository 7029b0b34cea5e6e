-- Share of failed requests per endpoint over the trailing five minutes.
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors,
       count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_ratio
FROM request_logs WHERE timestamp > TIMESTAMPTZ '2026-03-14 23:54:59.999999+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00' GROUP BY endpoint
