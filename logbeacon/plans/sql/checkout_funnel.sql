WITH r AS (
  SELECT DISTINCT log_id, session_id, endpoint, timestamp AS ts FROM request_logs
  WHERE timestamp IS NOT NULL AND session_id IS NOT NULL AND coalesce(status_code < 400, true)
), a AS (SELECT session_id, min(ts) AS t1 FROM r WHERE starts_with(endpoint, '/api/v2/catalog') GROUP BY 1),
b AS (SELECT session_id, min(ts) AS t2 FROM r JOIN a USING (session_id) WHERE starts_with(endpoint, '/api/cart') AND ts >= t1 GROUP BY 1),
c AS (SELECT session_id, min(ts) AS t3 FROM r JOIN b USING (session_id) WHERE starts_with(endpoint, '/api/checkout') AND ts >= t2 GROUP BY 1),
s AS (SELECT CAST(t1 AS DATE) AS date, t1, t2, t3 FROM a LEFT JOIN b USING (session_id) LEFT JOIN c USING (session_id))
SELECT date, 1 AS stage, '/api/v2/catalog' AS path, count(t1) AS sessions, 1.0 AS share, CAST(NULL AS DOUBLE) AS avg_seconds FROM s GROUP BY date
UNION ALL SELECT date, 2, '/api/cart', count(t2), count(t2) / count(*), avg((epoch_us(t2) - epoch_us(t1)) / 1e6) FROM s GROUP BY date
UNION ALL SELECT date, 3, '/api/checkout', count(t3), count(t3) / count(*), avg((epoch_us(t3) - epoch_us(t2)) / 1e6) FROM s GROUP BY date
