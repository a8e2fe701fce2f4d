-- ingest_raw_tables: rows read, rejected by the validation rules, and current ids kept.
WITH @BASE@,
r_purchase_orders AS (SELECT *, COALESCE(order_id IS NULL, FALSE) OR COALESCE(customer_id IS NULL, FALSE) OR COALESCE(part_id IS NULL, FALSE) OR COALESCE(supplier_id IS NULL, FALSE) OR COALESCE(plant_id IS NULL, FALSE) OR COALESCE(order_date IS NULL, FALSE) OR COALESCE(promised_delivery_date IS NULL, FALSE) OR COALESCE(supplier_commitment_date IS NULL, FALSE) OR COALESCE(quantity_ordered IS NULL, FALSE) OR COALESCE(unit_price IS NULL, FALSE) OR COALESCE(order_status IS NULL, FALSE) OR COALESCE(order_status NOT IN ('OPEN', 'SHIPPED', 'DELIVERED', 'CANCELLED'), FALSE) OR COALESCE(quantity_ordered < 0, FALSE) OR COALESCE(promised_delivery_date < order_date, FALSE) AS rejected FROM purchase_orders),
r_shipments AS (SELECT *, COALESCE(shipment_id IS NULL, FALSE) OR COALESCE(order_id IS NULL, FALSE) OR COALESCE(ship_date IS NULL, FALSE) OR COALESCE(carrier_eta IS NULL, FALSE) OR COALESCE(quantity_shipped IS NULL, FALSE) OR COALESCE(carrier IS NULL, FALSE) OR COALESCE(shipping_cost IS NULL, FALSE) OR COALESCE(delivery_date < ship_date, FALSE) OR COALESCE(quantity_shipped < 0, FALSE) OR COALESCE(order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL), FALSE) AS rejected FROM shipments),
r_suppliers AS (SELECT *, COALESCE(supplier_id IS NULL, FALSE) OR COALESCE(supplier_name IS NULL, FALSE) OR COALESCE(country IS NULL, FALSE) OR COALESCE(region IS NULL, FALSE) OR COALESCE(reliability_score IS NULL, FALSE) OR COALESCE(lead_time_days_avg IS NULL, FALSE) AS rejected FROM suppliers),
r_parts AS (SELECT *, COALESCE(part_id IS NULL, FALSE) OR COALESCE(part_name IS NULL, FALSE) OR COALESCE(category IS NULL, FALSE) OR COALESCE(unit_cost IS NULL, FALSE) OR COALESCE(weight_kg IS NULL, FALSE) OR COALESCE(criticality IS NULL, FALSE) AS rejected FROM parts),
r_customers AS (SELECT *, COALESCE(customer_id IS NULL, FALSE) OR COALESCE(customer_name IS NULL, FALSE) OR COALESCE(segment IS NULL, FALSE) OR COALESCE(country IS NULL, FALSE) OR COALESCE(region IS NULL, FALSE) AS rejected FROM customers),
r_plants AS (SELECT *, COALESCE(plant_id IS NULL, FALSE) OR COALESCE(plant_name IS NULL, FALSE) OR COALESCE(country IS NULL, FALSE) OR COALESCE(region IS NULL, FALSE) OR COALESCE(capacity_units_per_day IS NULL, FALSE) AS rejected FROM plants),
r_questions AS (SELECT *, COALESCE(question_id IS NULL, FALSE) OR COALESCE(asked_at IS NULL, FALSE) OR COALESCE(user_handle IS NULL, FALSE) AS rejected FROM questions)
SELECT 'purchase_orders' AS table_name, COUNT(*) AS rows_read, COUNT_IF(rejected) AS rows_rejected, COUNT(DISTINCT order_id) FILTER (WHERE NOT rejected) AS rows_current FROM r_purchase_orders
UNION ALL
SELECT 'shipments' AS table_name, COUNT(*) AS rows_read, COUNT_IF(rejected) AS rows_rejected, COUNT(DISTINCT shipment_id) FILTER (WHERE NOT rejected) AS rows_current FROM r_shipments
UNION ALL
SELECT 'suppliers' AS table_name, COUNT(*) AS rows_read, COUNT_IF(rejected) AS rows_rejected, COUNT(DISTINCT supplier_id) FILTER (WHERE NOT rejected) AS rows_current FROM r_suppliers
UNION ALL
SELECT 'parts' AS table_name, COUNT(*) AS rows_read, COUNT_IF(rejected) AS rows_rejected, COUNT(DISTINCT part_id) FILTER (WHERE NOT rejected) AS rows_current FROM r_parts
UNION ALL
SELECT 'customers' AS table_name, COUNT(*) AS rows_read, COUNT_IF(rejected) AS rows_rejected, COUNT(DISTINCT customer_id) FILTER (WHERE NOT rejected) AS rows_current FROM r_customers
UNION ALL
SELECT 'plants' AS table_name, COUNT(*) AS rows_read, COUNT_IF(rejected) AS rows_rejected, COUNT(DISTINCT plant_id) FILTER (WHERE NOT rejected) AS rows_current FROM r_plants
UNION ALL
SELECT 'questions' AS table_name, COUNT(*) AS rows_read, COUNT_IF(rejected) AS rows_rejected, COUNT(DISTINCT question_id) FILTER (WHERE NOT rejected) AS rows_current FROM r_questions
