-- Per archived day: devices active that day, and devices with no row on any earlier day.
WITH r AS (SELECT DISTINCT imei, pt FROM adlog_archive WHERE pt IS NOT NULL)
SELECT d.pt,
       CAST(count(DISTINCT CASE WHEN NOT EXISTS (
           SELECT 1 FROM r h WHERE h.imei = d.imei AND h.pt < d.pt) THEN d.imei END) AS BIGINT) AS new_user_count,
       CAST(count(DISTINCT d.imei) AS BIGINT) AS active_user_count
FROM r d
GROUP BY d.pt
