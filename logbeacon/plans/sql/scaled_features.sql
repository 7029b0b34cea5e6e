-- Complete feature rows divided by each feature's sample standard deviation.
WITH t AS (SELECT * FROM request_logs WHERE timestamp IS NOT NULL AND response_time IS NOT NULL
           AND status_code IS NOT NULL AND bytes_sent IS NOT NULL),
s AS (SELECT stddev_samp(response_time) AS sl, stddev_samp(status_code) AS ss, stddev_samp(bytes_sent) AS sb FROM t)
SELECT log_id, CASE WHEN sl = 0 THEN 0 ELSE response_time / sl END AS scaled_latency,
       CASE WHEN ss = 0 THEN 0 ELSE status_code / ss END AS scaled_status,
       CASE WHEN sb = 0 THEN 0 ELSE bytes_sent / sb END AS scaled_bytes
FROM t, s
