-- Requests, errors, latency and distinct clients per user-agent family, with each family's share of requests.
WITH t AS (
  SELECT *, CASE WHEN user_agent IS NULL OR trim(user_agent) = '' THEN 'missing'
                 WHEN regexp_matches(user_agent, '(?i)bot|crawler|spider|slurp') THEN 'crawler'
                 WHEN regexp_matches(user_agent, '(?i)python|curl|wget|httpclient|okhttp|java/|go-http|-sync/') THEN 'script'
                 WHEN regexp_matches(user_agent, '(?i)mozilla|browser|safari|chrome|firefox') THEN 'browser'
                 ELSE 'other' END AS family
  FROM request_logs WHERE timestamp IS NOT NULL),
f AS (SELECT family, count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors,
             avg(response_time) AS avg_response_time, count(DISTINCT ip) AS distinct_ips FROM t GROUP BY family)
SELECT family, requests, requests / sum(requests) OVER () AS request_share, errors, errors / requests AS error_rate,
       avg_response_time, distinct_ips
FROM f
