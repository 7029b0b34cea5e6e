WITH r AS (SELECT DISTINCT log_id, endpoint, date_trunc('hour', timestamp) AS h FROM request_logs WHERE timestamp IS NOT NULL),
n AS (SELECT endpoint, h, count(*) AS n FROM r GROUP BY ALL),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-08 00:00:00+00', TIMESTAMPTZ '2026-03-14 23:00:00+00', INTERVAL 1 HOUR)) AS hour_start),
cells AS (SELECT endpoint, hour_start FROM (SELECT DISTINCT endpoint FROM r), hours),
past AS (
  SELECT c.endpoint, c.hour_start, median(coalesce(n.n, 0)) AS expected
  FROM cells c CROSS JOIN range(1, 8) AS d(k)
  LEFT JOIN n ON n.endpoint IS NOT DISTINCT FROM c.endpoint AND epoch(n.h) = epoch(c.hour_start) - 86400 * d.k
  GROUP BY ALL
)
SELECT p.endpoint, p.hour_start, coalesce(n.n, 0) AS requests, CAST(expected AS BIGINT) AS expected,
       CASE WHEN coalesce(n.n, 0) > 3 * expected THEN 'SPIKE' ELSE 'DROP' END AS shift
FROM past p LEFT JOIN n ON n.endpoint IS NOT DISTINCT FROM p.endpoint AND epoch(n.h) = epoch(p.hour_start)
WHERE expected > 0 AND (coalesce(n.n, 0) > 3 * expected OR 3 * coalesce(n.n, 0) < expected)
