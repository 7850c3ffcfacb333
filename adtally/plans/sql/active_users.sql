-- Distinct devices on 2024-02-15 over all apps.
SELECT CAST(count(DISTINCT imei) AS BIGINT) AS active_user_count, '2024-02-15' AS pt
FROM adlog_archive
WHERE pt = '2024-02-15'
