-- All-ads table cells of January and February 2024 that differ from a recount from the archive.
WITH codes AS (
    SELECT * FROM (VALUES ('100'), ('101'), ('102'), ('103'), ('801'), ('802'), ('803'), ('804')) t(event)
),
a AS (
    SELECT coalesce(location_id, 'null') AS location_id, coalesce(app_id, 'null') AS app_id,
           coalesce(provider, 'null') AS provider, coalesce(ad_id, 'null') AS ad_id,
           coalesce(ad_type, 'null') AS ad_type, coalesce(data_source, 'null') AS data_source, pt, event, imei
    FROM adlog_archive
    WHERE pt BETWEEN '2024-01-01' AND '2024-02-29' AND event IN (SELECT event FROM codes)
),
rc AS (
    SELECT location_id, app_id, provider, ad_id, ad_type, data_source, pt, event,
           CAST(count(imei) AS BIGINT) AS recount
    FROM a GROUP BY ALL
),
t AS (
    SELECT location_id, app_id, provider, ad_id, ad_type, data_source, pt, codes.event,
           CASE codes.event WHEN '100' THEN event100 WHEN '101' THEN event101 WHEN '102' THEN event102
                WHEN '103' THEN event103 WHEN '801' THEN event801 WHEN '802' THEN event802
                WHEN '803' THEN event803 WHEN '804' THEN event804 END AS table_count
    FROM counter_rows, codes
    WHERE target = 'data_cp_mid_count' AND pt BETWEEN '2024-01-01' AND '2024-02-29'
)
SELECT location_id, app_id, provider, ad_id, ad_type, data_source, pt, event, t.table_count, rc.recount
FROM t FULL OUTER JOIN rc USING (location_id, app_id, provider, ad_id, ad_type, data_source, pt, event)
WHERE t.table_count IS DISTINCT FROM rc.recount
