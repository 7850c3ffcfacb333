-- Per app and archived day: active devices, and devices whose first row in the app is that day.
WITH r AS (
    SELECT DISTINCT imei, coalesce(app_id, '0') AS app_id, pt FROM adlog_archive WHERE pt IS NOT NULL
),
active AS (SELECT app_id, pt, count(DISTINCT imei) AS a FROM r GROUP BY app_id, pt),
pairs_new AS (
    SELECT c.app_id, c.pt, c.imei FROM r c
    WHERE NOT EXISTS (
        SELECT 1 FROM r h WHERE h.app_id = c.app_id AND h.imei IS NOT DISTINCT FROM c.imei AND h.pt < c.pt
    )
),
new AS (SELECT app_id, pt, count(DISTINCT imei) AS n FROM pairs_new GROUP BY app_id, pt)
SELECT a.app_id, a.pt, CAST(n.n AS BIGINT) AS new_user_count, CAST(a.a AS BIGINT) AS active_user_count
FROM active a LEFT JOIN new n ON a.app_id = n.app_id AND a.pt = n.pt
