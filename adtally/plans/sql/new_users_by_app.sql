-- Devices new to each app on 2024-02-15: pairs of the day missing from all earlier pairs.
WITH r AS (
    SELECT imei, coalesce(app_id, '0') AS app_id, pt FROM adlog_archive WHERE pt IS NOT NULL
),
cur AS (SELECT DISTINCT imei, app_id FROM r WHERE pt = '2024-02-15'),
hist AS (SELECT DISTINCT imei, app_id FROM r WHERE pt < '2024-02-15'),
new_pairs AS (
    SELECT c.imei, c.app_id FROM cur c
    WHERE NOT EXISTS (
        SELECT 1 FROM hist h WHERE h.app_id = c.app_id AND h.imei IS NOT DISTINCT FROM c.imei
    )
)
SELECT app_id, CAST(count(DISTINCT imei) AS BIGINT) AS new_user_count, '2024-02-15' AS pt
FROM new_pairs
GROUP BY app_id
