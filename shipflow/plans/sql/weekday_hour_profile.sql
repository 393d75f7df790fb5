WITH h AS (SELECT * FROM {{hourly}} x), l AS (SELECT site, max(day) AS d FROM h GROUP BY 1),
m AS (SELECT h.site, isodow(h.day) - 1 AS weekday, h.hour, avg(h.cum) AS mean_cum
      FROM h JOIN l ON l.site = h.site WHERE h.day >= l.d - 28 GROUP BY 1, 2, 3)
SELECT l.site, CAST(w.weekday AS INT) AS weekday, CAST(g.hour AS INT) AS hour, m.mean_cum
FROM l CROSS JOIN range(0, 7) w(weekday) CROSS JOIN range(0, 24) g(hour)
LEFT JOIN m ON m.site = l.site AND m.weekday = w.weekday AND m.hour = g.hour
