WITH dates AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '@AS_OF@', INTERVAL 1 MONTH) AS t(d)
),
known_orders AS (
  SELECT report_date, o.* FROM dates JOIN purchase_orders o ON updated_at IS NULL OR updated_at < report_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY report_date, order_id ORDER BY updated_at DESC NULLS LAST,
    customer_id DESC NULLS LAST, part_id DESC NULLS LAST, supplier_id DESC NULLS LAST, plant_id DESC NULLS LAST,
    order_date DESC NULLS LAST, promised_delivery_date DESC NULLS LAST, supplier_commitment_date DESC NULLS LAST,
    quantity_ordered DESC NULLS LAST, unit_price DESC NULLS LAST, order_status DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1
),
known_shipments AS (
  SELECT report_date, s.* FROM dates JOIN shipments s ON updated_at IS NULL OR updated_at < report_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY report_date, shipment_id ORDER BY updated_at DESC NULLS LAST,
    order_id DESC NULLS LAST, ship_date DESC NULLS LAST, carrier_eta DESC NULLS LAST, delivery_date DESC NULLS LAST,
    quantity_shipped DESC NULLS LAST, carrier DESC NULLS LAST, shipping_cost DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1
),
totals AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, report_date, COUNT(*) AS total_shipments,
         COUNT(*) FILTER (delivery_date <= promised_delivery_date AND quantity_shipped >= quantity_ordered) AS otif_count
  FROM known_orders JOIN known_shipments USING (report_date, order_id)
  WHERE order_status = 'DELIVERED' AND delivery_date IS NOT NULL AND report_date > date_trunc('month', order_date)
  GROUP BY ALL
),
rates AS (
  SELECT *, CAST(ROUND(CAST(100 * otif_count AS DECIMAL(28,12)) / total_shipments, 2) AS DOUBLE) AS otif_rate
  FROM totals
)
SELECT *, otif_rate - LAG(otif_rate) OVER (PARTITION BY order_month ORDER BY report_date) AS change FROM rates
