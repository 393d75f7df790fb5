WITH s AS (SELECT * FROM {{shipments}} x), r AS (SELECT * FROM {{yoy_range}} y),
cg AS (
  SELECT category,
         coalesce(sum(CASE WHEN ship_date BETWEEN r.f AND r.t THEN boxes END), 0) AS c,
         coalesce(sum(CASE WHEN ship_date BETWEEN r.f - 365 AND r.t - 365 THEN boxes END), 0) AS p
  FROM s, r WHERE category IS NOT NULL GROUP BY category
), topc AS (
  SELECT category, (c - p) / p * 100 AS cat_pct, row_number() OVER (ORDER BY (c - p) / p * 100 DESC, category) AS cat_rank
  FROM cg WHERE p > 0 QUALIFY cat_rank <= 5
), ig AS (
  SELECT s.category, item,
         coalesce(sum(CASE WHEN ship_date BETWEEN r.f AND r.t THEN boxes END), 0) AS c,
         coalesce(sum(CASE WHEN ship_date BETWEEN r.f - 365 AND r.t - 365 THEN boxes END), 0) AS p
  FROM s, r WHERE item IS NOT NULL AND s.category IN (SELECT category FROM topc) GROUP BY s.category, item
), topi AS (
  SELECT category, item, (c - p) / p * 100 AS item_pct,
         row_number() OVER (PARTITION BY category ORDER BY (c - p) / p * 100 DESC, item) AS item_rank
  FROM ig WHERE p > 0 QUALIFY item_rank <= 5
)
SELECT CAST(cat_rank AS INT) AS cat_rank, t.category, cat_pct, CAST(item_rank AS INT) AS item_rank, item, item_pct
FROM topc t LEFT JOIN topi i ON i.category = t.category
