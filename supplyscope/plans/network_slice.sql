-- network_slice: links among the 20 smallest APAC suppliers and Enterprise customers.
WITH @BASE@,
e AS (
  SELECT 'supplier_plant' AS link_type, supplier_id AS from_id, plant_id AS to_id, COUNT(*) AS orders
  FROM cur_orders GROUP BY supplier_id, plant_id
  UNION ALL
  SELECT 'plant_customer', plant_id, customer_id, COUNT(*) FROM cur_orders GROUP BY plant_id, customer_id
),
s AS (SELECT supplier_id FROM cur_suppliers WHERE region IN ('APAC') ORDER BY supplier_id LIMIT 20),
c AS (SELECT customer_id FROM cur_customers WHERE segment IN ('Enterprise') ORDER BY customer_id LIMIT 20),
sp AS (SELECT * FROM e WHERE link_type = 'supplier_plant' AND from_id IN (SELECT supplier_id FROM s))
SELECT * FROM sp
UNION ALL
SELECT * FROM e WHERE link_type = 'plant_customer' AND to_id IN (SELECT customer_id FROM c)
  AND from_id IN (SELECT to_id FROM sp)
