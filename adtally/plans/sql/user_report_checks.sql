-- Report rows breaking the reports' laws.
SELECT 'app' AS report, app_id, pt, 'new_above_active' AS rule
FROM app_user_report WHERE new_user_count > active_user_count
UNION ALL
SELECT 'day', NULL, pt, 'new_above_active'
FROM day_user_report WHERE new_user_count > active_user_count
UNION ALL
SELECT 'day', NULL, d.pt, 'overall_above_app_sum'
FROM day_user_report d
JOIN (SELECT pt, coalesce(sum(active_user_count), 0) AS s FROM app_user_report GROUP BY pt) a ON a.pt = d.pt
WHERE d.active_user_count > a.s
