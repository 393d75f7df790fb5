WITH s AS (SELECT * FROM {{shipments}} x),
l AS (
  SELECT 'item' AS level, item AS name, coalesce(sum(boxes), 0) AS boxes, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
  FROM s WHERE item IS NOT NULL GROUP BY item
  UNION ALL
  SELECT 'category', category, coalesce(sum(boxes), 0), CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2))
  FROM s WHERE category IS NOT NULL GROUP BY category
)
SELECT level, name, boxes, amount,
       CAST(row_number() OVER (PARTITION BY level ORDER BY amount DESC, name) AS INT) AS rank
FROM l
