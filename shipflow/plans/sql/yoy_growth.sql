WITH s AS (SELECT * FROM {{shipments}} x), r AS (SELECT * FROM {{yoy_range}} y),
g AS (
  SELECT category,
         CAST(coalesce(sum(CASE WHEN ship_date BETWEEN r.f AND r.t THEN boxes END), 0) AS DOUBLE) AS curr_boxes,
         CAST(coalesce(sum(CASE WHEN ship_date BETWEEN r.f - 365 AND r.t - 365 THEN boxes END), 0) AS DOUBLE) AS prev_boxes
  FROM s, r WHERE category IS NOT NULL GROUP BY category
)
SELECT category, curr_boxes, prev_boxes, (curr_boxes - prev_boxes) / prev_boxes * 100 AS pct FROM g WHERE prev_boxes > 0
