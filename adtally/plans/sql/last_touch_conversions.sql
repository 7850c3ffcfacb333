WITH events AS (
  SELECT DISTINCT *, try_cast(replace(replace(server_time, 'T', ' '), 'Z', '') AS timestamp) AS moment
  FROM adlog_archive
  WHERE regexp_full_match(server_time,
          '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}Z)')
    AND event IN ('101', '102') AND imei NOT IN ('', '000000000000000', '111111111111111')
),
touches AS (
  SELECT imei, moment, min(coalesce(ad_id, 'null')) AS ad_id
  FROM events WHERE event = '101' AND moment IS NOT NULL GROUP BY ALL
),
credited AS (
  SELECT o.moment, (
    SELECT arg_max(t.ad_id, t.moment) FROM touches t
    WHERE t.imei = o.imei AND t.moment < o.moment AND t.moment >= o.moment - INTERVAL 168 HOUR
  ) AS ad_id
  FROM events o WHERE o.event = '102' AND o.moment IS NOT NULL
)
SELECT strftime(moment, '%Y-%m-%d') AS pt, ad_id, CAST(count(*) AS bigint) AS conversions
FROM credited GROUP BY ALL
