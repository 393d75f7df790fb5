SELECT ship_date, item, category, boxes, units, amount, seq_no, tiers
FROM {{parsed_rows}} p
WHERE pulled_at = (SELECT max(pulled_at) FROM ship_rows)
QUALIFY row_number() OVER (PARTITION BY ship_date, item, category
                           ORDER BY pulled_at DESC, src_file DESC, row_no DESC) = 1
