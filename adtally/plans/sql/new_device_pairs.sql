-- (device, app) pairs of 2024-02-15 with no earlier row; a null device matches a null device.
WITH r AS (
    SELECT imei, coalesce(app_id, '0') AS app_id, pt FROM adlog_archive WHERE pt IS NOT NULL
)
SELECT DISTINCT c.imei, c.app_id
FROM r c
WHERE c.pt = '2024-02-15'
  AND NOT EXISTS (
      SELECT 1 FROM r h WHERE h.pt < '2024-02-15' AND h.app_id = c.app_id AND h.imei IS NOT DISTINCT FROM c.imei
  )
