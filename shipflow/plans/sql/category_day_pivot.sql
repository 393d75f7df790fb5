WITH d AS (
  SELECT ship_date, category, coalesce(sum(boxes), 0) AS boxes, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
  FROM {{shipments}} s WHERE ship_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
), dates AS (
  SELECT ship_date, CAST(row_number() OVER (ORDER BY ship_date DESC) AS INT) AS date_rank
  FROM (SELECT DISTINCT ship_date FROM d) u QUALIFY date_rank <= 5
), cells AS (SELECT d.*, date_rank FROM d JOIN dates USING (ship_date)),
cats AS (SELECT DISTINCT category FROM cells),
grid AS (SELECT category, ship_date, date_rank FROM cats CROSS JOIN dates),
mx AS (SELECT date_rank, max(boxes) AS m FROM cells GROUP BY 1),
body AS (
  SELECT g.category, g.date_rank, g.ship_date, c.boxes, c.amount,
         CASE WHEN mx.m > 0 AND c.boxes IS NOT NULL THEN least(c.boxes / mx.m, 1.0) END AS share
  FROM grid g LEFT JOIN cells c ON c.category = g.category AND c.date_rank = g.date_rank
  LEFT JOIN mx ON mx.date_rank = g.date_rank
), pos AS (
  SELECT category, CAST(row_number() OVER (ORDER BY boxes DESC NULLS LAST, category) AS INT) AS position
  FROM body WHERE date_rank = 1
)
SELECT b.*, p.position FROM body b JOIN pos p USING (category)
UNION ALL
SELECT '합계', date_rank, ship_date, sum(boxes), CAST(sum(amount) AS DECIMAL(18,2)), NULL, NULL FROM cells GROUP BY 2, 3
