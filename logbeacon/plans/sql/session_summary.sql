-- Client sessions: a new session starts where consecutive requests of one session_id are 30 minutes or more apart.
WITH t AS (SELECT session_id, user_id, timestamp, status_code FROM request_logs
           WHERE timestamp IS NOT NULL AND session_id IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts
      FROM t WINDOW w AS (PARTITION BY session_id ORDER BY timestamp)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session_no FROM b)
SELECT session_id, max(user_id) AS user_id, min(timestamp) AS first_request, max(timestamp) AS last_request,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1000000.0 AS duration_s,
       count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors
FROM s GROUP BY session_id, session_no
