-- Nearest saved centre (newest usable version) and risk by cluster size for every timed request.
WITH usable AS (
  SELECT model_version FROM model_centres GROUP BY model_version
  HAVING count(*) = 3 AND count(DISTINCT cluster_id) = 3
     AND bool_and(coalesce(len(centre) = 3 AND len(feature_scale) = 3 AND len(feature_mean) = 3
         AND list_count(centre) = 3 AND list_count(feature_scale) = 3 AND list_count(feature_mean) = 3, false))),
mc AS (SELECT *, row_number() OVER (ORDER BY train_rows DESC, cluster_id) - 1 AS risk
       FROM model_centres WHERE model_version = (SELECT max(model_version) FROM usable)),
pts AS (
  SELECT r.log_id, r.status_code, r.response_time, c.cluster_id, c.risk,
         pow(coalesce(r.response_time, c.feature_mean[1]) / c.feature_scale[1] - c.centre[1], 2)
       + pow(coalesce(r.status_code, c.feature_mean[2]) / c.feature_scale[2] - c.centre[2], 2)
       + pow(coalesce(r.bytes_sent, c.feature_mean[3]) / c.feature_scale[3] - c.centre[3], 2) AS d,
         r.ctid_rn
  FROM (SELECT *, row_number() OVER () AS ctid_rn FROM request_logs WHERE timestamp IS NOT NULL) r CROSS JOIN mc c),
nearest AS (
  SELECT log_id, status_code, response_time, arg_min(cluster_id, (d, cluster_id)) AS cluster,
         arg_min(risk, (d, cluster_id)) AS risk
  FROM pts GROUP BY ctid_rn, log_id, status_code, response_time),
scored AS (
  SELECT *, ([0.1, 0.5, 0.9]::DOUBLE[])[risk + 1] AS anomaly_score, ['NORMAL', 'MEDIUM_RISK', 'HIGH_RISK'][risk + 1] AS anomaly_type FROM nearest)
SELECT log_id, cluster, anomaly_score, anomaly_score > 0.7 AS is_anomaly,
       CASE WHEN anomaly_score > 0.8 THEN 'high' WHEN anomaly_score > 0.5 THEN 'medium' ELSE 'low' END AS ml_confidence,
       anomaly_type, 'ML' AS detection_method
FROM scored
