WITH r AS (SELECT a.*, n.name FROM {{access_log}} a LEFT JOIN ip_names n ON n.ip = a.ip WHERE a.ts IS NOT NULL AND a.ip IS NOT NULL),
v AS (SELECT CAST(hour(ts) AS INT) AS hour, CASE WHEN name IS NOT NULL AND name <> '' THEN name ELSE ip END AS visitor FROM r)
SELECT hour, count(*) AS requests, list_sort(list_distinct(list(visitor))) AS visitors FROM v GROUP BY hour
