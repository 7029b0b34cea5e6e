-- Rate of rule-flagged requests over the trailing five minutes with its band.
WITH s AS (SELECT *, CASE WHEN status_code >= 500 THEN 0.9 WHEN response_time > 2000 THEN 0.8 WHEN response_time > 1000 THEN 0.6
            WHEN status_code >= 400 THEN 0.5 WHEN response_time > 500 THEN 0.3 ELSE 0.1 END::DOUBLE AS anomaly_score, CASE WHEN status_code >= 500 THEN 'CRITICAL_ERROR' WHEN response_time > 2000 THEN 'VERY_SLOW_RESPONSE'
            WHEN response_time > 1000 THEN 'SLOW_RESPONSE' WHEN status_code >= 400 THEN 'ERROR'
            WHEN response_time > 500 THEN 'MEDIUM_RESPONSE' ELSE 'NORMAL' END AS anomaly_type FROM request_logs WHERE timestamp IS NOT NULL AND timestamp > TIMESTAMPTZ '2026-03-14 23:54:59.999999+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00'), c AS (SELECT count(*) FILTER (WHERE anomaly_score > 0.5) AS anomalies FROM s)
SELECT anomalies, anomalies / 300.0 AS rate,
       CASE WHEN anomalies / 300.0 >= 20 THEN 'red' WHEN anomalies / 300.0 >= 5 THEN 'yellow' ELSE 'green' END AS band FROM c
