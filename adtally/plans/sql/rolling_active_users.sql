-- Distinct devices with a row in the seven days ending on each archived day.
WITH days AS (SELECT DISTINCT CAST(pt AS DATE) AS d FROM adlog_archive WHERE pt IS NOT NULL),
dev AS (
    SELECT DISTINCT imei, CAST(pt AS DATE) AS d FROM adlog_archive WHERE pt IS NOT NULL AND imei IS NOT NULL
)
SELECT strftime(days.d, '%Y-%m-%d') AS pt, CAST(count(DISTINCT dev.imei) AS BIGINT) AS active_7d
FROM days LEFT JOIN dev ON dev.d BETWEEN days.d - 6 AND days.d
GROUP BY days.d
