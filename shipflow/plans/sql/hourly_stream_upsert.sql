SELECT * FROM {{hourly}} h
