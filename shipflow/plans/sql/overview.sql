WITH s AS (SELECT * FROM {{shipments}} x WHERE ship_date IS NOT NULL),
d AS (
  SELECT 'year' AS dimension, CAST(year(ship_date) AS VARCHAR) AS bucket, boxes, units, amount FROM s
  UNION ALL SELECT 'month', CAST(month(ship_date) AS VARCHAR), boxes, units, amount FROM s
  UNION ALL SELECT 'week', CAST(weekofyear(ship_date) AS VARCHAR), boxes, units, amount FROM s
  UNION ALL SELECT 'period', CASE WHEN day(ship_date) <= 10 THEN 'start' WHEN day(ship_date) <= 20 THEN 'mid' ELSE 'end' END,
                   boxes, units, amount FROM s
  UNION ALL SELECT 'weekday', CAST(isodow(ship_date) AS VARCHAR), boxes, units, amount FROM s
)
SELECT dimension, bucket, coalesce(sum(boxes), 0) AS boxes, coalesce(sum(units), 0) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM d GROUP BY dimension, bucket
