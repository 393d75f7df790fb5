SELECT * FROM {{access_log}} a
