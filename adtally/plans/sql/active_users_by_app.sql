-- Distinct devices per app on 2024-02-15.
SELECT coalesce(app_id, '0') AS app_id, CAST(count(DISTINCT imei) AS BIGINT) AS active_user_count,
       '2024-02-15' AS pt
FROM adlog_archive
WHERE pt = '2024-02-15'
GROUP BY 1
