-- Request rate over the trailing five minutes with its band.
SELECT count(*) AS requests, count(*) / 300.0 AS rate,
       CASE WHEN count(*) / 300.0 >= 500 THEN 'red' WHEN count(*) / 300.0 >= 100 THEN 'yellow' ELSE 'green' END AS band
FROM request_logs WHERE timestamp > TIMESTAMPTZ '2026-03-14 23:54:59.999999+00' AND timestamp <= TIMESTAMPTZ '2026-03-14 23:59:59.999999+00'
