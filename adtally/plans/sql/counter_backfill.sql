-- The all-ads table after setting recounts of February 2024 from the archive.
WITH a AS (
    SELECT * FROM adlog_archive
    WHERE pt BETWEEN '2024-02-01' AND '2024-02-29'
      AND event IN ('100', '101', '102', '103', '801', '802', '803', '804')
),
rc AS (
    SELECT coalesce(location_id, 'null') AS location_id, coalesce(app_id, 'null') AS app_id,
           coalesce(provider, 'null') AS provider, coalesce(ad_id, 'null') AS ad_id,
           coalesce(ad_type, 'null') AS ad_type, coalesce(data_source, 'null') AS data_source, pt,
           CAST(sum(CASE WHEN event = '100' THEN CAST(imei IS NOT NULL AS INT) END) AS BIGINT) AS event100,
           CAST(sum(CASE WHEN event = '101' THEN CAST(imei IS NOT NULL AS INT) END) AS BIGINT) AS event101,
           CAST(sum(CASE WHEN event = '102' THEN CAST(imei IS NOT NULL AS INT) END) AS BIGINT) AS event102,
           CAST(sum(CASE WHEN event = '103' THEN CAST(imei IS NOT NULL AS INT) END) AS BIGINT) AS event103,
           CAST(sum(CASE WHEN event = '801' THEN CAST(imei IS NOT NULL AS INT) END) AS BIGINT) AS event801,
           CAST(sum(CASE WHEN event = '802' THEN CAST(imei IS NOT NULL AS INT) END) AS BIGINT) AS event802,
           CAST(sum(CASE WHEN event = '803' THEN CAST(imei IS NOT NULL AS INT) END) AS BIGINT) AS event803,
           CAST(sum(CASE WHEN event = '804' THEN CAST(imei IS NOT NULL AS INT) END) AS BIGINT) AS event804
    FROM a
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
cur AS (
    SELECT location_id, app_id, provider, ad_id, ad_type, data_source, pt,
           event100, event101, event102, event103, event801, event802, event803, event804
    FROM counter_rows WHERE target = 'data_cp_mid_count'
)
SELECT location_id, app_id, provider, ad_id, ad_type, data_source, pt,
       coalesce(rc.event100, cur.event100) AS event100, coalesce(rc.event101, cur.event101) AS event101,
       coalesce(rc.event102, cur.event102) AS event102, coalesce(rc.event103, cur.event103) AS event103,
       coalesce(rc.event801, cur.event801) AS event801, coalesce(rc.event802, cur.event802) AS event802,
       coalesce(rc.event803, cur.event803) AS event803, coalesce(rc.event804, cur.event804) AS event804
FROM cur FULL OUTER JOIN rc USING (location_id, app_id, provider, ad_id, ad_type, data_source, pt)
