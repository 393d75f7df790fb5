SELECT category, ds, sum(y) AS y FROM (
  SELECT category, item, ship_date AS ds, sum(boxes) AS y FROM {{shipments}} s
  WHERE ship_date IS NOT NULL AND boxes IS NOT NULL AND item IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2, 3
) u GROUP BY category, ds
