WITH @BASE@,
cur_parts AS (
  SELECT * FROM parts QUALIFY ROW_NUMBER() OVER (PARTITION BY part_id ORDER BY updated_at DESC NULLS LAST,
    part_name DESC NULLS LAST, category DESC NULLS LAST, unit_cost DESC NULLS LAST, weight_kg DESC NULLS LAST,
    criticality DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
arrived AS (
  SELECT o.supplier_id, o.part_id, s.delivery_date <= o.promised_delivery_date AND s.quantity_shipped >= o.quantity_ordered AS good
  FROM cur_shipments s JOIN cur_orders o ON s.order_id = o.order_id
  WHERE o.order_status = 'DELIVERED' AND s.delivery_date IS NOT NULL
),
otif AS (
  SELECT supplier_id, CAST(ROUND(CAST(100 * COUNT(*) FILTER (good) AS DECIMAL(28,12)) / COUNT(*), 2) AS DOUBLE) AS otif
  FROM arrived WHERE supplier_id IN (SELECT supplier_id FROM suppliers) GROUP BY supplier_id
),
able AS (SELECT DISTINCT part_id, supplier_id, otif FROM arrived JOIN otif USING (supplier_id)),
overdue AS (SELECT *, quantity_ordered * unit_price AS order_value FROM cur_orders
            WHERE order_status = 'OPEN' AND promised_delivery_date < DATE '@AS_OF@'),
others AS (
  SELECT o.order_id, COUNT(*) AS n, first(a.supplier_id ORDER BY a.otif DESC, a.supplier_id) AS best,
         MAX(a.otif) AS otif
  FROM overdue o JOIN able a ON a.part_id = o.part_id AND a.supplier_id <> o.supplier_id GROUP BY o.order_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.segment IS NOT DISTINCT FROM 'Enterprise' DESC,
         CASE p.criticality WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END,
         o.order_value DESC, o.order_id) AS INTEGER) AS priority,
       o.order_id, o.supplier_id, o.part_id, o.customer_id, o.order_value, COALESCE(x.n, 0) AS alternatives,
       x.best AS best_supplier_id, x.otif AS best_otif
FROM overdue o LEFT JOIN cur_customers c USING (customer_id) LEFT JOIN cur_parts p ON o.part_id = p.part_id
LEFT JOIN others x ON o.order_id = x.order_id
