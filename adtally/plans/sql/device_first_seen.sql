-- First day, last day and active days of each (device, app) pair with a device and a day.
SELECT imei, coalesce(app_id, '0') AS app_id, min(pt) AS first_pt, max(pt) AS last_pt,
       CAST(count(DISTINCT pt) AS BIGINT) AS active_days
FROM adlog_archive
WHERE imei IS NOT NULL AND pt IS NOT NULL
GROUP BY 1, 2
