SELECT max(ship_date) - 29 AS f, max(ship_date) AS t FROM {{shipments}} s
