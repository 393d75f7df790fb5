SELECT a.ip, count(*) AS requests
FROM {{access_log}} a LEFT JOIN ip_names n ON n.ip = a.ip
WHERE a.ip IS NOT NULL AND (n.name IS NULL OR n.name = '' OR n.name = a.ip)
GROUP BY a.ip
