-- Enriched timed request rows; processed_timestamp is a run clock and is left out of comparisons.
SELECT log_id, timestamp, ip, method, endpoint, status_code, response_time, user_agent, user_id, session_id,
       bytes_sent, referer, query_params, ingested_at,
       CAST(timezone('UTC', timestamp) AS DATE) AS date,
       CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour,
       CAST(minute(timezone('UTC', timestamp)) AS INTEGER) AS minute,
       CAST(dayofweek(timezone('UTC', timestamp)) + 1 AS INTEGER) AS day_of_week,
       status_code >= 400 AS is_error, response_time > 1000 AS is_slow, status_code >= 500 AS is_critical_error,
       CASE WHEN starts_with(ip, '192.168') OR starts_with(ip, '10.') THEN 'internal' ELSE 'external' END AS ip_class,
       CASE WHEN starts_with(endpoint, '/api/') THEN 'api' WHEN starts_with(endpoint, '/admin') THEN 'admin'
            WHEN starts_with(endpoint, '/auth') THEN 'auth' ELSE 'web' END AS endpoint_category,
       CASE WHEN method IN ('GET', 'HEAD') THEN 'read' WHEN method IN ('POST', 'PUT', 'PATCH') THEN 'write'
            WHEN method = 'DELETE' THEN 'delete' ELSE 'other' END AS method_category,
       CASE WHEN response_time < 100 THEN 'fast' WHEN response_time < 500 THEN 'medium'
            WHEN response_time < 1000 THEN 'slow' ELSE 'very_slow' END AS response_time_category,
       CASE WHEN hour(timezone('UTC', timestamp)) BETWEEN 9 AND 17 THEN 'business_hours'
            WHEN hour(timezone('UTC', timestamp)) BETWEEN 18 AND 22 THEN 'evening' ELSE 'off_hours' END AS hour_traffic_peak
FROM request_logs WHERE timestamp IS NOT NULL
