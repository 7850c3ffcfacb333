-- Distinct devices on 2024-02-15 with no earlier row in any app.
SELECT CAST(count(DISTINCT c.imei) AS BIGINT) AS new_user_count, '2024-02-15' AS pt
FROM adlog_archive c
WHERE c.pt = '2024-02-15' AND c.imei IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM adlog_archive h WHERE h.pt < '2024-02-15' AND h.imei = c.imei)
