WITH s AS (SELECT * FROM {{shipments}} x)
SELECT 'ship_date' AS column_name, 'date' AS data_type, count(*) - count(ship_date) AS null_count, count(ship_date) AS non_null_count FROM s
UNION ALL SELECT 'item', 'string', count(*) - count(item), count(item) FROM s
UNION ALL SELECT 'category', 'string', count(*) - count(category), count(category) FROM s
UNION ALL SELECT 'boxes', 'double', count(*) - count(boxes), count(boxes) FROM s
UNION ALL SELECT 'units', 'double', count(*) - count(units), count(units) FROM s
UNION ALL SELECT 'amount', 'decimal(18,2)', count(*) - count(amount), count(amount) FROM s
UNION ALL SELECT 'seq_no', 'bigint', count(*) - count(seq_no), count(seq_no) FROM s
UNION ALL SELECT 'tiers', 'bigint', count(*) - count(tiers), count(tiers) FROM s
