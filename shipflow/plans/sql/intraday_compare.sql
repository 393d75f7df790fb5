WITH h AS (SELECT * FROM {{hourly}} x), l AS (SELECT site, max(day) AS d FROM h GROUP BY 1)
SELECT l.site, l.d AS day, CAST(g.hour AS INT) AS hour, t.cum AS today, y.cum AS yesterday, z.cum AS two_days_ago
FROM l CROSS JOIN range(0, 24) g(hour)
LEFT JOIN h t ON t.site = l.site AND t.day = l.d AND t.hour = g.hour
LEFT JOIN h y ON y.site = l.site AND y.day = l.d - 1 AND y.hour = g.hour
LEFT JOIN h z ON z.site = l.site AND z.day = l.d - 2 AND z.hour = g.hour
