SELECT * FROM {{inventory_sync}} i
