-- Rule-ladder score of every timed request.
WITH s AS (SELECT *, CASE WHEN status_code >= 500 THEN 0.9 WHEN response_time > 2000 THEN 0.8 WHEN response_time > 1000 THEN 0.6
            WHEN status_code >= 400 THEN 0.5 WHEN response_time > 500 THEN 0.3 ELSE 0.1 END::DOUBLE AS anomaly_score, CASE WHEN status_code >= 500 THEN 'CRITICAL_ERROR' WHEN response_time > 2000 THEN 'VERY_SLOW_RESPONSE'
            WHEN response_time > 1000 THEN 'SLOW_RESPONSE' WHEN status_code >= 400 THEN 'ERROR'
            WHEN response_time > 500 THEN 'MEDIUM_RESPONSE' ELSE 'NORMAL' END AS anomaly_type FROM request_logs WHERE timestamp IS NOT NULL)
SELECT log_id, status_code, response_time, anomaly_score, anomaly_score > 0.5 AS is_anomaly,
       CASE WHEN anomaly_score > 0.8 THEN 'high' WHEN anomaly_score > 0.5 THEN 'medium' ELSE 'low' END AS ml_confidence,
       anomaly_type, 'RULE_BASED' AS detection_method
FROM s
