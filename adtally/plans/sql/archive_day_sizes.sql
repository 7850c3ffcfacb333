-- Rows and distinct devices per archive day, the null day included.
SELECT pt, CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT imei) AS BIGINT) AS devices
FROM adlog_archive
GROUP BY pt
