WITH h AS (SELECT * FROM {{hourly}} x), d AS (SELECT DISTINCT site, day FROM h)
SELECT d.site, d.day, list(h.cum ORDER BY g.hour) AS "values"
FROM d CROSS JOIN range(0, 24) g(hour) LEFT JOIN h ON h.site = d.site AND h.day = d.day AND h.hour = g.hour
GROUP BY d.site, d.day
