SELECT snap_date, snap_time, location, category, item, barcode, stock, avg_daily_out, tiers FROM {{inventory_ordered}} i
