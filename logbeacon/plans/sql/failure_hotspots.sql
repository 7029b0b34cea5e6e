WITH r AS (
  SELECT DISTINCT log_id, date_trunc('hour', timestamp) AS h, endpoint, method, user_agent, ip, coalesce(status_code >= 400, false) AS bad
  FROM request_logs WHERE timestamp IS NOT NULL
), hours AS (SELECT h, count(*) FILTER (bad) / count(*) AS p FROM r GROUP BY h),
g AS (
  SELECT h, endpoint, method, user_agent, ip, count(*) AS n, count(*) FILTER (bad) AS f,
         grouping(endpoint) AS e, grouping(method) AS m, grouping(user_agent) AS u, grouping(ip) AS i
  FROM r GROUP BY h, CUBE (endpoint, method, user_agent, ip)
), s AS (
  SELECT g.*, p, e + m + u + i AS open FROM g JOIN hours USING (h)
  WHERE e + m + u + i < 4 AND f >= 5 AND f - n * p > 4 * sqrt(n * p * (1 - p))
)
SELECT h AS hour_start,
       concat_ws(',', CASE e WHEN 0 THEN 'endpoint' END, CASE m WHEN 0 THEN 'method' END, CASE u WHEN 0 THEN 'user_agent' END, CASE i WHEN 0 THEN 'ip' END) AS attributes,
       endpoint, method, user_agent, ip, n AS requests, f AS failures, n * p AS expected_failures
FROM s WHERE NOT EXISTS (
  SELECT 1 FROM s AS w WHERE w.h = s.h AND w.open > s.open
    AND (w.e = 1 OR s.e = 0 AND w.endpoint IS NOT DISTINCT FROM s.endpoint)
    AND (w.m = 1 OR s.m = 0 AND w.method IS NOT DISTINCT FROM s.method)
    AND (w.u = 1 OR s.u = 0 AND w.user_agent IS NOT DISTINCT FROM s.user_agent)
    AND (w.i = 1 OR s.i = 0 AND w.ip IS NOT DISTINCT FROM s.ip)
)
