WITH n AS (SELECT * FROM {{numeric_long}} x),
ns AS (
  SELECT column_name, count(*)::DOUBLE AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
         quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
         max(value) AS max
  FROM n GROUP BY 1
), num AS (
  UNPIVOT ns ON count, mean, std, min, p25, p50, p75, max INTO NAME stat VALUE value
), t AS (
  SELECT 'item' AS column_name, item AS text FROM {{shipments}} a WHERE item IS NOT NULL
  UNION ALL SELECT 'category', category FROM {{shipments}} b WHERE category IS NOT NULL
), f AS (SELECT column_name, text, count(*) AS c FROM t GROUP BY 1, 2),
ts AS (SELECT column_name, sum(c)::DOUBLE AS count, count(*)::DOUBLE AS uniq, arg_min(text, (-c, text)) AS top,
              max(c)::DOUBLE AS freq FROM f GROUP BY 1)
SELECT column_name, stat, value, NULL::VARCHAR AS text_value FROM num
UNION ALL SELECT column_name, 'count', count, NULL FROM ts
UNION ALL SELECT column_name, 'unique', uniq, NULL FROM ts
UNION ALL SELECT column_name, 'top', NULL, top FROM ts
UNION ALL SELECT column_name, 'freq', freq, NULL FROM ts
