WITH @BASE@,
cur_parts AS (
  SELECT * FROM parts QUALIFY ROW_NUMBER() OVER (PARTITION BY part_id ORDER BY updated_at DESC NULLS LAST,
    part_name DESC NULLS LAST, category DESC NULLS LAST, unit_cost DESC NULLS LAST, weight_kg DESC NULLS LAST,
    criticality DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
sent AS (SELECT order_id, SUM(quantity_shipped) AS units FROM cur_shipments GROUP BY order_id),
missing AS (
  SELECT o.*, COALESCE(s.units, 0) AS units,
         o.order_status IN ('SHIPPED', 'DELIVERED') AND COALESCE(s.units, 0) < o.quantity_ordered AS short,
         o.order_status = 'OPEN' AND o.promised_delivery_date < DATE '@AS_OF@' AS overdue
  FROM cur_orders o LEFT JOIN sent s USING (order_id)
)
SELECT m.part_id, any_value(p.part_name) AS part_name, any_value(p.category) AS category,
       any_value(p.criticality) AS criticality, COUNT(*) FILTER (short) AS short_orders,
       COUNT(*) FILTER (overdue) AS overdue_orders,
       CAST(SUM(greatest(quantity_ordered - units, 0)) AS BIGINT) AS missing_units,
       SUM(quantity_ordered * unit_price) AS revenue_at_risk,
       COALESCE(any_value(p.criticality) = 'HIGH', FALSE) AS is_alert
FROM missing m LEFT JOIN cur_parts p USING (part_id) WHERE short OR overdue GROUP BY m.part_id
