WITH s AS (SELECT * FROM {{category_series}} x), t AS (SELECT max(ds) AS t FROM s),
train AS (SELECT s.*, row_number() OVER (PARTITION BY category ORDER BY ds DESC) AS r,
                 count(*) OVER (PARTITION BY category) AS n FROM s, t WHERE ds <= t.t - 7),
l AS (SELECT category, max(ds) AS last, CASE WHEN max(n) >= 14 THEN 0.7 * avg(y) FILTER (WHERE r <= 7)
             + 0.3 * avg(y) FILTER (WHERE r <= 14) ELSE avg(y) FILTER (WHERE r <= 7) END AS yhat FROM train GROUP BY 1),
m AS (SELECT s.category, s.y, l.yhat FROM s JOIN l ON s.category = l.category AND s.ds > l.last AND s.ds <= l.last + 7)
SELECT category, count(*) AS n, avg((y - yhat) ^ 2) AS mse, avg(abs(y - yhat)) AS mae,
       avg(abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) AS mape
FROM m GROUP BY category
