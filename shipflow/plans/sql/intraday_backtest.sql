WITH h AS (SELECT * FROM {{hourly}} x),
inc AS (SELECT site, day, hour, cum, cum - last_value(cum IGNORE NULLS) OVER (
          PARTITION BY site, day ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS inc FROM h),
past AS (
  SELECT site, day, arg_max(cum, hour) AS final FROM h WHERE cum IS NOT NULL GROUP BY site, day
), days AS (
  SELECT * FROM past p WHERE day < (SELECT max(day) FROM h WHERE h.site = p.site)
     AND EXISTS (SELECT 1 FROM past q WHERE q.site = p.site AND q.day BETWEEN p.day - 7 AND p.day - 1)
), m AS (
  SELECT d.site, d.day, i.hour, greatest(coalesce(avg(i.inc), 0), 0) AS m
  FROM days d JOIN inc i ON i.site = d.site AND i.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL
), seen AS (
  SELECT d.site, d.day, d.final, r.hour, coalesce(max(h.hour), -1) AS last_hour, coalesce(arg_max(h.cum, h.hour), 0) AS base
  FROM days d CROSS JOIN range(0, 23) r(hour)
  LEFT JOIN h ON h.site = d.site AND h.day = d.day AND h.hour <= r.hour AND h.cum IS NOT NULL GROUP BY ALL
), e AS (
  SELECT s.site, s.day, s.hour, any_value(s.final) AS final,
         any_value(s.base) + coalesce(sum(m.m), 0) - any_value(s.final) AS error
  FROM seen s LEFT JOIN m ON m.site = s.site AND m.day = s.day AND m.hour > s.last_hour GROUP BY ALL
)
SELECT site, CAST(hour AS INT) AS hour, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae,
       avg(abs(error) / greatest(abs(final), 2.220446049250313e-16)) AS mape
FROM e GROUP BY site, hour
