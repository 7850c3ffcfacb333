-- Per archived day: distinct devices, and those with rows in two or more apps that day.
WITH r AS (
    SELECT DISTINCT pt, imei, coalesce(app_id, '0') AS app_id FROM adlog_archive WHERE pt IS NOT NULL
),
per_device AS (SELECT pt, imei, count(*) AS apps FROM r GROUP BY pt, imei)
SELECT pt, CAST(count(imei) AS BIGINT) AS devices,
       CAST(count(CASE WHEN apps >= 2 THEN imei END) AS BIGINT) AS multi_app
FROM per_device
GROUP BY pt
