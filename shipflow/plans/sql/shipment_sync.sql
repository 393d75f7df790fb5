SELECT * FROM {{shipments}} s
