-- network_edges: supplier-plant and plant-customer links of current orders.
WITH @BASE@
SELECT 'supplier_plant' AS link_type, supplier_id AS from_id, plant_id AS to_id, COUNT(*) AS orders
FROM cur_orders GROUP BY supplier_id, plant_id
UNION ALL
SELECT 'plant_customer', plant_id, customer_id, COUNT(*) FROM cur_orders GROUP BY plant_id, customer_id
