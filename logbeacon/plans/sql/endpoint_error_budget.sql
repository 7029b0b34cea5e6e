WITH r AS (SELECT DISTINCT log_id, endpoint, CAST(timestamp AS DATE) AS date, coalesce(status_code >= 500, false) AS bad FROM request_logs WHERE timestamp IS NOT NULL),
d AS (SELECT endpoint, date, date_trunc('month', date) AS m, count(*) AS n, count(*) FILTER (bad) AS f FROM r GROUP BY ALL),
ends AS (SELECT m, max(date) AS last FROM d GROUP BY m),
spans AS (SELECT endpoint, m, min(date) AS first, sum(n) AS total FROM d GROUP BY endpoint, m),
days AS (SELECT endpoint, m, total, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM spans JOIN ends USING (m))
SELECT days.endpoint, days.date, coalesce(n, 0) AS requests, coalesce(f, 0) AS failures,
       sum(coalesce(f, 0)) OVER (PARTITION BY days.endpoint, days.m ORDER BY days.date) / (0.02 * total) AS budget_used
FROM days LEFT JOIN d ON days.endpoint IS NOT DISTINCT FROM d.endpoint AND days.date = d.date
