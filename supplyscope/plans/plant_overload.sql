WITH RECURSIVE @BASE@,
received AS (
  SELECT o.plant_id, s.delivery_date AS day, SUM(s.quantity_shipped) AS units
  FROM cur_shipments s JOIN cur_orders o ON s.order_id = o.order_id
  WHERE o.order_status = 'DELIVERED' AND s.delivery_date IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT plant_id, p.plant_name, day, units, CAST(capacity_units_per_day AS HUGEINT) AS capacity,
         ROW_NUMBER() OVER (PARTITION BY plant_id ORDER BY day) AS n
  FROM received JOIN cur_plants p USING (plant_id)
),
waiting AS (
  SELECT plant_id, n, day, greatest(units - capacity, 0) AS backlog FROM numbered WHERE n = 1
  UNION ALL
  SELECT r.plant_id, r.n, r.day, greatest(greatest(w.backlog - r.capacity * (r.day - w.day - 1), 0) + r.units - r.capacity, 0)
  FROM waiting w JOIN numbered r ON r.plant_id = w.plant_id AND r.n = w.n + 1
)
SELECT r.plant_id, r.plant_name, r.day AS delivery_date, CAST(r.units AS BIGINT) AS received_units,
       CAST(ROUND(CAST(100 * r.units AS DECIMAL(28,12)) / NULLIF(r.capacity, 0), 1) AS DOUBLE) AS utilization_pct,
       CAST(w.backlog AS BIGINT) AS backlog_units
FROM numbered r JOIN waiting w ON r.plant_id = w.plant_id AND r.n = w.n
