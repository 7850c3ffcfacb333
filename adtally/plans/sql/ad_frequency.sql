WITH exposures AS (
  SELECT DISTINCT * FROM adlog_archive
  WHERE event = '100' AND imei NOT IN ('', '000000000000000', '111111111111111')
),
seen AS (SELECT imei, coalesce(ad_id, 'null') AS ad_id, count(*) AS frequency FROM exposures GROUP BY ALL)
SELECT ad_id, frequency, count(*) AS devices FROM seen GROUP BY ALL
