WITH truth AS (
  SELECT log_id, is_anomaly AND coalesce(kind = 'slow_response', false) AS slow FROM anomaly_reviews
  WHERE is_anomaly IS NOT NULL QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), r AS (
  SELECT DISTINCT log_id, method, response_time AS rt, slow FROM request_logs JOIN truth USING (log_id)
  WHERE timestamp IS NOT NULL AND response_time IS NOT NULL
), v AS (SELECT DISTINCT method, rt AS threshold FROM r),
t AS (
  SELECT v.method, v.threshold, count(*) AS reviewed, count_if(slow) AS slow,
         count_if(slow AND rt > threshold) AS tp, count_if(NOT slow AND rt > threshold) AS fp
  FROM v JOIN r ON v.method IS NOT DISTINCT FROM r.method GROUP BY ALL
)
SELECT method, threshold, reviewed, slow, tp / nullif(tp + fp, 0) AS precision, tp / slow AS recall, 2 * tp / (tp + fp + slow) AS f1
FROM t WHERE slow > 0
QUALIFY row_number() OVER (PARTITION BY method ORDER BY 2 * tp / (tp + fp + slow) DESC, threshold) = 1
