WITH @BASE@,
live AS (
  SELECT * FROM cur_orders WHERE order_status IN ('OPEN', 'SHIPPED', 'DELIVERED')
     AND supplier_id IN (SELECT supplier_id FROM cur_suppliers)
),
sole AS (
  SELECT part_id, MIN(supplier_id) AS supplier_id FROM live
  GROUP BY part_id HAVING COUNT(DISTINCT supplier_id) = 1
),
waiting AS (SELECT * FROM live WHERE order_status = 'OPEN')
SELECT s.supplier_id, s.supplier_name, s.region AS supplier_region,
       (SELECT COUNT(*) FROM waiting w WHERE w.supplier_id = s.supplier_id) AS open_orders,
       COALESCE((SELECT SUM(quantity_ordered * unit_price) FROM waiting w WHERE w.supplier_id = s.supplier_id), 0)
         AS open_value,
       (SELECT COUNT(DISTINCT plant_id) FROM waiting w WHERE w.supplier_id = s.supplier_id) AS plants,
       (SELECT COUNT(DISTINCT customer_id) FROM waiting w WHERE w.supplier_id = s.supplier_id) AS customers,
       (SELECT COUNT(*) FROM sole p WHERE p.supplier_id = s.supplier_id) AS sole_source_parts,
       COALESCE((SELECT SUM(quantity_ordered * unit_price) FROM waiting w
                 WHERE w.supplier_id = s.supplier_id AND w.part_id IN (SELECT part_id FROM sole)), 0)
         AS sole_source_value
FROM cur_suppliers s
