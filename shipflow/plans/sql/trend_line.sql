WITH d AS (
  SELECT ship_date, category, coalesce(sum(boxes), 0) AS boxes
  FROM {{shipments}} s WHERE ship_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
), x AS (SELECT *, CAST(ship_date - min(ship_date) OVER (PARTITION BY category) AS DOUBLE) AS xd FROM d),
f AS (SELECT category, CASE WHEN count(DISTINCT xd) >= 2 THEN regr_slope(boxes, xd) END AS s,
              regr_intercept(boxes, xd) AS i, avg(boxes) AS m FROM x GROUP BY 1),
g AS (SELECT category, coalesce(s, 0) AS slope, CASE WHEN s IS NULL THEN m ELSE i END AS intercept FROM f)
SELECT x.category, x.ship_date, x.boxes, g.intercept + g.slope * x.xd AS fitted, g.slope, g.intercept
FROM x JOIN g USING (category)
