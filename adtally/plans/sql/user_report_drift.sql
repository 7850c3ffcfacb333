-- Published user-report cells of archived days that differ from a recount from the archive.
WITH r AS (
    SELECT DISTINCT imei, coalesce(app_id, '0') AS app_id, pt FROM adlog_archive WHERE pt IS NOT NULL
),
days AS (SELECT DISTINCT pt FROM r),
firsts AS (SELECT imei, app_id, min(pt) AS f FROM r GROUP BY imei, app_id),
app_active AS (SELECT app_id, pt, count(DISTINCT imei) AS a FROM r GROUP BY app_id, pt),
app_new AS (SELECT app_id, f AS pt, count(DISTINCT imei) AS n FROM firsts GROUP BY app_id, f),
app_rc AS (
    SELECT a.app_id, a.pt, n.n AS new_user_count, a.a AS active_user_count
    FROM app_active a LEFT JOIN app_new n ON a.app_id = n.app_id AND a.pt = n.pt
),
d AS (SELECT DISTINCT imei, pt FROM r),
dfirst AS (SELECT imei, min(pt) AS f FROM d WHERE imei IS NOT NULL GROUP BY imei),
day_rc AS (
    SELECT days.pt,
           (SELECT count(*) FROM dfirst WHERE dfirst.f = days.pt) AS new_user_count,
           (SELECT count(DISTINCT imei) FROM d WHERE d.pt = days.pt) AS active_user_count
    FROM days
),
rc AS (
    SELECT 'app' AS report, app_id, pt, 'new_user_count' AS measure, new_user_count AS v FROM app_rc
    UNION ALL SELECT 'app', app_id, pt, 'active_user_count', active_user_count FROM app_rc
    UNION ALL SELECT 'day', NULL, pt, 'new_user_count', new_user_count FROM day_rc
    UNION ALL SELECT 'day', NULL, pt, 'active_user_count', active_user_count FROM day_rc
),
tb AS (
    SELECT 'app' AS report, app_id, pt, 'new_user_count' AS measure, new_user_count AS v
    FROM app_user_report WHERE pt IN (SELECT pt FROM days)
    UNION ALL SELECT 'app', app_id, pt, 'active_user_count', active_user_count
    FROM app_user_report WHERE pt IN (SELECT pt FROM days)
    UNION ALL SELECT 'day', NULL, pt, 'new_user_count', new_user_count
    FROM day_user_report WHERE pt IN (SELECT pt FROM days)
    UNION ALL SELECT 'day', NULL, pt, 'active_user_count', active_user_count
    FROM day_user_report WHERE pt IN (SELECT pt FROM days)
)
SELECT coalesce(tb.report, rc.report) AS report, coalesce(tb.app_id, rc.app_id) AS app_id,
       coalesce(tb.pt, rc.pt) AS pt, coalesce(tb.measure, rc.measure) AS measure,
       CAST(tb.v AS BIGINT) AS table_value, CAST(rc.v AS BIGINT) AS recount
FROM tb FULL OUTER JOIN rc
  ON tb.report = rc.report AND tb.app_id IS NOT DISTINCT FROM rc.app_id AND tb.pt = rc.pt AND tb.measure = rc.measure
WHERE tb.v IS DISTINCT FROM rc.v
