WITH r AS (
  SELECT DISTINCT log_id, ip, user_id, ingested_at, regexp_extract(ip, '^(.*)\.[0-9]+$', 1) AS network FROM request_logs
  WHERE regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
), v AS (
  SELECT log_id, arg_max(is_anomaly AND coalesce(kind = 'suspicious_ip', false), (reviewed_at, review_id)) AS bad
  FROM anomaly_reviews WHERE is_anomaly IS NOT NULL GROUP BY log_id
)
SELECT network, count(bad) AS reviewed, count(*) FILTER (bad) AS suspicious, count(*) AS requests, count(DISTINCT ip) AS clients,
       count(DISTINCT user_id) AS accounts, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM r LEFT JOIN v USING (log_id) GROUP BY network
HAVING count(*) FILTER (bad) >= 2 AND 2 * count(*) FILTER (bad) > count(bad)
