-- Devices new on each archived day and how many of them have a row 1 and 7 days later.
WITH dev AS (
    SELECT DISTINCT imei, CAST(pt AS DATE) AS d FROM adlog_archive WHERE pt IS NOT NULL AND imei IS NOT NULL
),
days AS (SELECT DISTINCT CAST(pt AS DATE) AS d FROM adlog_archive WHERE pt IS NOT NULL),
firsts AS (SELECT imei, min(d) AS f FROM dev GROUP BY imei),
last_day AS (SELECT max(d) AS m FROM days)
SELECT strftime(days.d, '%Y-%m-%d') AS pt,
       CAST((SELECT count(*) FROM firsts WHERE f = days.d) AS BIGINT) AS new_user_count,
       CASE WHEN days.d + 1 <= (SELECT m FROM last_day) THEN CAST((
           SELECT count(*) FROM firsts x JOIN dev y ON x.imei = y.imei AND y.d = x.f + 1 WHERE x.f = days.d
       ) AS BIGINT) END AS returned_d1,
       CASE WHEN days.d + 7 <= (SELECT m FROM last_day) THEN CAST((
           SELECT count(*) FROM firsts x JOIN dev y ON x.imei = y.imei AND y.d = x.f + 7 WHERE x.f = days.d
       ) AS BIGINT) END AS returned_d7
FROM days
