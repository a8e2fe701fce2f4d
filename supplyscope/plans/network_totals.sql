WITH @BASE@,
sups AS (SELECT supplier_id FROM cur_suppliers WHERE region = 'APAC'),
custs AS (SELECT customer_id FROM cur_customers WHERE segment = 'Enterprise'),
counts AS (
  SELECT (SELECT COUNT(*) FROM sups) AS suppliers, (SELECT COUNT(*) FROM cur_plants) AS plants,
         (SELECT COUNT(*) FROM custs) AS customers,
         (SELECT COUNT(*) FROM (SELECT DISTINCT supplier_id, plant_id FROM cur_orders
                                WHERE supplier_id IN (SELECT * FROM sups))) AS supplier_plant_links,
         (SELECT COUNT(*) FROM (SELECT DISTINCT plant_id, customer_id FROM cur_orders
                                WHERE customer_id IN (SELECT * FROM custs))) AS plant_customer_links
)
SELECT *, supplier_plant_links + plant_customer_links AS connections FROM counts
