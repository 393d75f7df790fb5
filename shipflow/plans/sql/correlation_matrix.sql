WITH s AS (SELECT boxes AS a1, units AS a2, CAST(amount AS DOUBLE) AS a3, CAST(seq_no AS DOUBLE) AS a4,
                  CAST(tiers AS DOUBLE) AS a5 FROM {{shipments}} x),
names AS (SELECT * FROM (VALUES (1, 'boxes'), (2, 'units'), (3, 'amount'), (4, 'seq_no'), (5, 'tiers')) v(i, n)),
long AS (
  SELECT row_number() OVER () AS rid, * FROM s
), pairs AS (
  SELECT x.i AS i, y.i AS j, x.n AS col_a, y.n AS col_b FROM names x, names y
), vals AS (
  SELECT rid, 1 AS i, a1 AS v FROM long UNION ALL SELECT rid, 2, a2 FROM long UNION ALL SELECT rid, 3, a3 FROM long
  UNION ALL SELECT rid, 4, a4 FROM long UNION ALL SELECT rid, 5, a5 FROM long
), joined AS (
  SELECT p.col_a, p.col_b, p.i, p.j, va.v AS x, vb.v AS y
  FROM pairs p JOIN vals va ON va.i = p.i JOIN vals vb ON vb.i = p.j AND vb.rid = va.rid
  WHERE va.v IS NOT NULL AND vb.v IS NOT NULL
), agg AS (
  SELECT col_a, col_b, i, j, count(*) AS n, stddev_samp(x) AS sx, stddev_samp(y) AS sy, corr(x, y) AS r FROM joined GROUP BY ALL
)
SELECT p.col_a, p.col_b,
       CASE WHEN a.n >= 2 AND a.sx > 0 AND a.sy > 0 THEN CASE WHEN p.i = p.j THEN 1.0 ELSE a.r END END AS corr
FROM pairs p LEFT JOIN agg a ON a.i = p.i AND a.j = p.j
