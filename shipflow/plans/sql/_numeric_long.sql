SELECT column_name, value FROM (
  SELECT 'boxes' AS column_name, boxes AS value FROM {{shipments}} a
  UNION ALL SELECT 'units', units FROM {{shipments}} b
  UNION ALL SELECT 'amount', CAST(amount AS DOUBLE) FROM {{shipments}} c
  UNION ALL SELECT 'seq_no', CAST(seq_no AS DOUBLE) FROM {{shipments}} d
  UNION ALL SELECT 'tiers', CAST(tiers AS DOUBLE) FROM {{shipments}} e
) u WHERE value IS NOT NULL
