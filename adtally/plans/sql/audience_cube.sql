WITH events AS (
  SELECT pt[1:7] AS month, coalesce(app_id, '0') AS app_id, coalesce(provider, 'null') AS provider,
    coalesce(ad_type, 'null') AS ad_type, coalesce(data_source, 'null') AS data_source, imei
  FROM adlog_archive WHERE pt IS NOT NULL
)
SELECT month, app_id, provider, ad_type, data_source, count(DISTINCT imei) AS devices
FROM events GROUP BY month, CUBE (app_id, provider, ad_type, data_source)
