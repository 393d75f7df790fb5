WITH h AS (SELECT * FROM {{hourly}} x), l AS (SELECT site, max(day) AS d FROM h GROUP BY 1),
inc AS (
  SELECT h.site, h.hour,
         h.cum - last_value(h.cum IGNORE NULLS) OVER (PARTITION BY h.site, h.day ORDER BY h.hour
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS inc
  FROM h JOIN l ON l.site = h.site WHERE h.day >= l.d - 7 AND h.day < l.d
), m AS (SELECT site, hour, greatest(coalesce(avg(inc), 0), 0) AS m FROM inc GROUP BY 1, 2),
today AS (SELECT h.site, h.hour, CAST(trunc(h.cum) AS DOUBLE) AS actual FROM h JOIN l ON l.site = h.site AND h.day = l.d
          WHERE h.cum IS NOT NULL),
g AS (
  SELECT l.site, l.d, CAST(r.hour AS INT) AS hour, t.actual, coalesce(m.m, 0) AS m
  FROM l CROSS JOIN range(0, 24) r(hour)
  LEFT JOIN today t ON t.site = l.site AND t.hour = r.hour LEFT JOIN m ON m.site = l.site AND m.hour = r.hour
), last AS (SELECT site, max(hour) FILTER (WHERE actual IS NOT NULL) AS lh,
                   arg_max(actual, hour) FILTER (WHERE actual IS NOT NULL) AS base FROM g GROUP BY 1),
v AS (
  SELECT g.*, coalesce(last.lh, -1) AS lh, coalesce(last.base, 0) AS base,
         coalesce(last_value(g.actual IGNORE NULLS) OVER (PARTITION BY g.site ORDER BY g.hour
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS ff,
         sum(CASE WHEN g.hour > coalesce(last.lh, -1) THEN g.m ELSE 0 END) OVER (PARTITION BY g.site ORDER BY g.hour
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ms
  FROM g JOIN last ON last.site = g.site
)
SELECT site, d AS day, hour, round_even(CASE WHEN hour > lh THEN base + ms ELSE ff END, 0) AS value,
       actual IS NOT NULL AS is_actual
FROM v
