-- upsert_orders: the current order table, newest version per order_id.
WITH @BASE@
SELECT * FROM cur_orders
