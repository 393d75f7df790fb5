WITH s AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY ds) - 1 AS i,
                  count(*) OVER (PARTITION BY category) AS n FROM {{category_series}} x WHERE y > 0),
t AS (SELECT *, CASE WHEN i >= 3 AND i <= n - 4 THEN avg(y) OVER (PARTITION BY category ORDER BY ds
                     ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend FROM s WHERE n >= 14),
pm AS (SELECT category, i % 7 AS pos, avg(y / trend) AS m FROM t WHERE trend IS NOT NULL GROUP BY 1, 2),
se AS (SELECT category, pos, m / avg(m) OVER (PARTITION BY category) AS seasonal FROM pm)
SELECT t.category, t.ds, t.y, t.trend, se.seasonal, t.y / (t.trend * se.seasonal) AS resid
FROM t LEFT JOIN se ON se.category = t.category AND se.pos = t.i % 7
