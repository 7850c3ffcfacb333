-- Devices of 2024-02-15 with no earlier row in any app, a null device included.
SELECT DISTINCT c.imei
FROM adlog_archive c
WHERE c.pt = '2024-02-15'
  AND NOT EXISTS (
      SELECT 1 FROM adlog_archive h
      WHERE h.pt IS NOT NULL AND h.pt < '2024-02-15' AND h.imei IS NOT DISTINCT FROM c.imei
  )
