WITH s AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY ds DESC) AS r,
                  count(*) OVER (PARTITION BY category) AS n FROM {{category_series}} x),
l AS (SELECT category, max(ds) AS last, max(n) AS n, avg(y) FILTER (WHERE r <= 7) AS m7, avg(y) FILTER (WHERE r <= 14) AS m14
      FROM s GROUP BY 1),
v AS (SELECT category, last, CASE WHEN n >= 14 THEN 0.7 * m7 + 0.3 * m14 ELSE m7 END AS level FROM l)
SELECT category, CAST(last + CAST(h AS INTEGER) AS DATE) AS ds, level AS yhat, level AS yhat_lower, level AS yhat_upper
FROM v, range(1, 31) t(h)
