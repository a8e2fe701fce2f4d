-- Shared views for checking the Spark plans with a second engine (DuckDB).
-- Input tables are views named after the tables; every query file starts
-- with "WITH @BASE@" and may add its own views after it.
cur_orders AS (
  SELECT * FROM purchase_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY
    updated_at DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST,
    part_id DESC NULLS LAST, supplier_id DESC NULLS LAST, plant_id DESC NULLS LAST,
    order_date DESC NULLS LAST, promised_delivery_date DESC NULLS LAST,
    supplier_commitment_date DESC NULLS LAST, quantity_ordered DESC NULLS LAST,
    unit_price DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
cur_shipments AS (
  SELECT * FROM shipments QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY
    updated_at DESC NULLS LAST, shipment_id DESC NULLS LAST, order_id DESC NULLS LAST,
    ship_date DESC NULLS LAST, carrier_eta DESC NULLS LAST, delivery_date DESC NULLS LAST,
    quantity_shipped DESC NULLS LAST, carrier DESC NULLS LAST, shipping_cost DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1
),
cur_suppliers AS (
  SELECT * FROM suppliers QUALIFY ROW_NUMBER() OVER (PARTITION BY supplier_id ORDER BY
    updated_at DESC NULLS LAST, supplier_id DESC NULLS LAST, supplier_name DESC NULLS LAST,
    country DESC NULLS LAST, region DESC NULLS LAST, reliability_score DESC NULLS LAST,
    lead_time_days_avg DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
cur_customers AS (
  SELECT * FROM customers QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY
    updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST,
    segment DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1
),
cur_plants AS (
  SELECT * FROM plants QUALIFY ROW_NUMBER() OVER (PARTITION BY plant_id ORDER BY
    updated_at DESC NULLS LAST, plant_id DESC NULLS LAST, plant_name DESC NULLS LAST,
    country DESC NULLS LAST, region DESC NULLS LAST, capacity_units_per_day DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1
),
cur_registry AS (
  SELECT * FROM metric_registry QUALIFY ROW_NUMBER() OVER (PARTITION BY metric_id ORDER BY
    updated_at DESC NULLS LAST, metric_id DESC NULLS LAST, metric_name DESC NULLS LAST,
    metric_variant DESC NULLS LAST, description DESC NULLS LAST, metric_sql DESC NULLS LAST,
    unit DESC NULLS LAST, direction DESC NULLS LAST, owner_team DESC NULLS LAST,
    source_tables DESC NULLS LAST, source_columns DESC NULLS LAST,
    is_canonical DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
scored AS (
  SELECT s.shipment_id, s.order_id, o.supplier_id, o.plant_id, o.customer_id,
         CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, o.order_status,
         s.delivery_date, s.carrier, c.segment AS customer_segment, c.country AS customer_country,
         COALESCE(s.delivery_date <= o.promised_delivery_date, FALSE) AS on_time_erp,
         COALESCE(s.delivery_date <= s.carrier_eta, FALSE) AS on_time_logistics,
         COALESCE(s.ship_date <= o.supplier_commitment_date, FALSE) AS on_time_supplier,
         COALESCE(s.quantity_shipped >= o.quantity_ordered, FALSE) AS in_full,
         CAST(s.delivery_date - o.order_date AS INTEGER) AS lead_time_days
  FROM cur_shipments s JOIN cur_orders o ON s.order_id = o.order_id
  LEFT JOIN cur_customers c ON o.customer_id = c.customer_id
),
scored_flags AS (
  SELECT *, on_time_erp AND in_full AS otif_erp,
         on_time_logistics AND in_full AS otif_logistics,
         on_time_supplier AND in_full AS otif_supplier,
         (on_time_erp <> on_time_logistics) OR (on_time_erp <> on_time_supplier) AS conflicted
  FROM scored
),
delivered AS (
  SELECT * FROM scored_flags WHERE order_status = 'DELIVERED' AND delivery_date IS NOT NULL
),
dim_sup AS (
  SELECT supplier_id, supplier_name, country AS supplier_country, region AS supplier_region,
         reliability_score FROM cur_suppliers
),
dim_plant AS (
  SELECT plant_id, plant_name, country AS plant_country, region AS plant_region FROM cur_plants
),
mart_erp_otif AS (
  SELECT a.order_month, a.supplier_id, d.supplier_name, d.supplier_country, d.supplier_region,
         d.reliability_score, a.plant_id, p.plant_name, p.plant_country, p.plant_region,
         a.customer_segment, a.customer_country, a.total_orders, a.total_shipments,
         a.on_time_count, a.in_full_count, a.otif_count,
         CAST(ROUND(CAST(100.0 * on_time_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS on_time_rate,
         CAST(ROUND(CAST(100.0 * in_full_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS in_full_rate,
         CAST(ROUND(CAST(100.0 * otif_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS otif_rate
  FROM (SELECT order_month, supplier_id, plant_id, customer_segment, customer_country,
               COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_shipments,
               COUNT_IF(on_time_erp) AS on_time_count, COUNT_IF(in_full) AS in_full_count,
               COUNT_IF(otif_erp) AS otif_count
        FROM delivered GROUP BY ALL) a
  LEFT JOIN dim_sup d ON a.supplier_id = d.supplier_id
  LEFT JOIN dim_plant p ON a.plant_id = p.plant_id
),
mart_logistics_otif AS (
  SELECT a.order_month, a.supplier_id, d.supplier_name, d.supplier_country, d.supplier_region,
         d.reliability_score, a.plant_id, p.plant_name, p.plant_country, p.plant_region,
         a.customer_segment, a.customer_country, a.carrier, a.total_orders, a.total_shipments,
         a.on_time_count, a.in_full_count, a.otif_count,
         CAST(ROUND(CAST(100.0 * on_time_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS on_time_rate,
         CAST(ROUND(CAST(100.0 * in_full_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS in_full_rate,
         CAST(ROUND(CAST(100.0 * otif_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS otif_rate
  FROM (SELECT order_month, supplier_id, plant_id, customer_segment, customer_country, carrier,
               COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_shipments,
               COUNT_IF(on_time_logistics) AS on_time_count, COUNT_IF(in_full) AS in_full_count,
               COUNT_IF(otif_logistics) AS otif_count
        FROM delivered GROUP BY ALL) a
  LEFT JOIN dim_sup d ON a.supplier_id = d.supplier_id
  LEFT JOIN dim_plant p ON a.plant_id = p.plant_id
),
mart_supplier_otif AS (
  SELECT a.order_month, a.supplier_id, d.supplier_name, d.supplier_country, d.supplier_region,
         d.reliability_score, a.plant_id, p.plant_name, p.plant_country, p.plant_region,
         a.customer_segment, a.customer_country, a.total_orders, a.total_shipments,
         a.on_time_count, a.in_full_count, a.otif_count,
         CAST(ROUND(CAST(100.0 * on_time_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS on_time_rate,
         CAST(ROUND(CAST(100.0 * in_full_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS in_full_rate,
         CAST(ROUND(CAST(100.0 * otif_count / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS otif_rate
  FROM (SELECT order_month, supplier_id, plant_id, customer_segment, customer_country,
               COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_shipments,
               COUNT_IF(on_time_supplier) AS on_time_count, COUNT_IF(in_full) AS in_full_count,
               COUNT_IF(otif_supplier) AS otif_count
        FROM scored_flags WHERE order_status IN ('SHIPPED', 'DELIVERED') GROUP BY ALL) a
  LEFT JOIN dim_sup d ON a.supplier_id = d.supplier_id
  LEFT JOIN dim_plant p ON a.plant_id = p.plant_id
),
canonical AS (
  SELECT arg_min_null(metric_id, metric_id) AS canonical_metric_id,
         arg_min_null(metric_variant, metric_id) AS canonical_definition,
         arg_min_null(owner_team, metric_id) AS canonical_owner
  FROM cur_registry WHERE metric_name = 'On-Time In-Full' AND is_canonical
  HAVING COUNT(*) > 0
),
mart_canonical_otif AS (
  SELECT a.order_month, a.supplier_id, d.supplier_name, d.supplier_country, d.supplier_region,
         d.reliability_score, a.plant_id, p.plant_name, p.plant_country, p.plant_region,
         a.customer_segment, a.customer_country, k.canonical_metric_id, k.canonical_definition,
         k.canonical_owner, a.total_orders, a.total_shipments,
         CAST(ROUND(CAST(100.0 * n_otif / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS otif_rate_canonical,
         CAST(ROUND(CAST(100.0 * n_erp / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS on_time_rate_erp,
         CAST(ROUND(CAST(100.0 * n_log / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS on_time_rate_logistics,
         CAST(ROUND(CAST(100.0 * n_sup / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS on_time_rate_supplier,
         CAST(ROUND(CAST(100.0 * n_full / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS in_full_rate,
         a.conflicted_shipments,
         CAST(ROUND(CAST(100.0 * conflicted_shipments / NULLIF(total_shipments, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS conflict_rate
  FROM (SELECT order_month, supplier_id, plant_id, customer_segment, customer_country,
               COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_shipments,
               COUNT_IF(otif_erp) AS n_otif, COUNT_IF(on_time_erp) AS n_erp,
               COUNT_IF(on_time_logistics) AS n_log, COUNT_IF(on_time_supplier) AS n_sup,
               COUNT_IF(in_full) AS n_full, COUNT_IF(conflicted) AS conflicted_shipments
        FROM delivered GROUP BY ALL) a
  CROSS JOIN canonical k
  LEFT JOIN dim_sup d ON a.supplier_id = d.supplier_id
  LEFT JOIN dim_plant p ON a.plant_id = p.plant_id
),
mart_lead_time AS (
  SELECT a.order_month, a.supplier_id, d.supplier_name, d.supplier_country, d.supplier_region,
         d.reliability_score, a.plant_id, p.plant_name, p.plant_country, p.plant_region,
         a.customer_segment, a.customer_country, a.total_orders, a.total_shipments,
         CAST(ROUND(CAST(a_avg AS DECIMAL(28,12)), 1) AS DOUBLE) AS avg_lead_time_days,
         CAST(ROUND(CAST(a_med AS DECIMAL(28,12)), 1) AS DOUBLE) AS median_lead_time_days,
         a.min_lead_time_days, a.max_lead_time_days,
         CAST(ROUND(CAST(a_p95 AS DECIMAL(28,12)), 1) AS DOUBLE) AS p95_lead_time_days,
         CAST(ROUND(CAST(a_sd AS DECIMAL(28,12)), 1) AS DOUBLE) AS stddev_lead_time_days
  FROM (SELECT order_month, supplier_id, plant_id, customer_segment, customer_country,
               COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_shipments,
               AVG(lead_time_days) AS a_avg,
               quantile_cont(lead_time_days, 0.5) AS a_med,
               MIN(lead_time_days) AS min_lead_time_days, MAX(lead_time_days) AS max_lead_time_days,
               quantile_cont(lead_time_days, 0.95) AS a_p95,
               STDDEV_SAMP(lead_time_days) AS a_sd
        FROM delivered GROUP BY ALL) a
  LEFT JOIN dim_sup d ON a.supplier_id = d.supplier_id
  LEFT JOIN dim_plant p ON a.plant_id = p.plant_id
),
ship_per_order AS (
  SELECT order_id, COUNT(*) AS shipment_count, SUM(quantity_shipped) AS total_shipped,
         MAX(delivery_date) AS latest_delivery_date
  FROM cur_shipments GROUP BY order_id
),
order_fill AS (
  SELECT o.order_id, o.supplier_id, o.plant_id, o.customer_id,
         CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
         o.quantity_ordered, o.unit_price, CAST(sp.total_shipped AS BIGINT) AS total_shipped,
         CAST(sp.shipment_count AS BIGINT) AS shipment_count,
         sp.total_shipped >= o.quantity_ordered AS is_fully_filled,
         CAST(GREATEST(o.quantity_ordered - sp.total_shipped, 0) AS BIGINT) AS shortfall_qty
  FROM cur_orders o JOIN ship_per_order sp ON o.order_id = sp.order_id
  WHERE o.order_status IN ('SHIPPED', 'DELIVERED')
),
order_risk AS (
  SELECT o.order_id, o.supplier_id, o.plant_id, o.customer_id,
         CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, o.order_status,
         CAST(o.quantity_ordered * o.unit_price AS DECIMAL(38,2)) AS order_value,
         CAST(COALESCE(sp.shipment_count, 0) AS BIGINT) AS shipment_count,
         CAST(COALESCE(sp.total_shipped, 0) AS BIGINT) AS total_shipped,
         sp.latest_delivery_date,
         COALESCE(o.order_status = 'DELIVERED' AND sp.latest_delivery_date > o.promised_delivery_date, FALSE) AS is_late_delivery,
         COALESCE(o.order_status IN ('SHIPPED', 'DELIVERED') AND COALESCE(sp.total_shipped, 0) < o.quantity_ordered, FALSE) AS is_short_shipped,
         COALESCE(o.order_status = 'OPEN' AND DATE '@AS_OF@' > o.promised_delivery_date, FALSE) AS is_overdue_open
  FROM cur_orders o LEFT JOIN ship_per_order sp ON o.order_id = sp.order_id
  WHERE o.order_status IN ('OPEN', 'SHIPPED', 'DELIVERED')
),
order_risk_flags AS (
  SELECT *, is_late_delivery OR is_short_shipped OR is_overdue_open AS is_at_risk FROM order_risk
),
mart_fill_rate AS (
  SELECT a.order_month, a.supplier_id, d.supplier_name, d.supplier_country, d.supplier_region,
         a.plant_id, p.plant_name, p.plant_country, p.plant_region,
         a.customer_segment, a.customer_country, a.total_orders, a.total_shipments,
         a.total_qty_ordered, a.total_qty_shipped, a.total_shortfall_qty, a.fully_filled_orders,
         CAST(ROUND(CAST(100.0 * total_qty_shipped / NULLIF(total_qty_ordered, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS fill_rate,
         CAST(ROUND(CAST(100.0 * fully_filled_orders / NULLIF(total_orders, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS perfect_order_rate,
         a.shortfall_revenue
  FROM (SELECT f.order_month, f.supplier_id, f.plant_id, c.segment AS customer_segment,
               c.country AS customer_country, COUNT(*) AS total_orders,
               CAST(SUM(shipment_count) AS BIGINT) AS total_shipments,
               CAST(SUM(quantity_ordered) AS BIGINT) AS total_qty_ordered,
               CAST(SUM(total_shipped) AS BIGINT) AS total_qty_shipped,
               CAST(SUM(shortfall_qty) AS BIGINT) AS total_shortfall_qty,
               COUNT_IF(is_fully_filled) AS fully_filled_orders,
               CAST(SUM(shortfall_qty * unit_price) AS DECIMAL(38,2)) AS shortfall_revenue
        FROM order_fill f LEFT JOIN cur_customers c ON f.customer_id = c.customer_id
        GROUP BY ALL) a
  LEFT JOIN dim_sup d ON a.supplier_id = d.supplier_id
  LEFT JOIN dim_plant p ON a.plant_id = p.plant_id
),
mart_revenue_at_risk AS (
  SELECT a.order_month, a.supplier_id, d.supplier_name, d.supplier_country, d.supplier_region,
         a.plant_id, p.plant_name, p.plant_country, p.plant_region,
         a.customer_segment, a.customer_country, a.total_orders, a.total_order_value,
         a.at_risk_orders, a.revenue_at_risk, a.late_delivery_orders, a.late_delivery_revenue,
         a.short_shipped_orders, a.short_shipped_revenue, a.overdue_open_orders,
         a.overdue_open_revenue,
         CAST(ROUND(CAST(100.0 * at_risk_orders / NULLIF(total_orders, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS at_risk_rate,
         CAST(ROUND(CAST(100.0 * CAST(revenue_at_risk AS DOUBLE) / NULLIF(CAST(total_order_value AS DOUBLE), 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS revenue_at_risk_pct
  FROM (SELECT r.order_month, r.supplier_id, r.plant_id, c.segment AS customer_segment,
               c.country AS customer_country, COUNT(*) AS total_orders,
               CAST(SUM(order_value) AS DECIMAL(38,2)) AS total_order_value,
               COUNT_IF(is_at_risk) AS at_risk_orders,
               CAST(SUM(CASE WHEN is_at_risk THEN order_value ELSE 0 END) AS DECIMAL(38,2)) AS revenue_at_risk,
               COUNT_IF(is_late_delivery) AS late_delivery_orders,
               CAST(SUM(CASE WHEN is_late_delivery THEN order_value ELSE 0 END) AS DECIMAL(38,2)) AS late_delivery_revenue,
               COUNT_IF(is_short_shipped) AS short_shipped_orders,
               CAST(SUM(CASE WHEN is_short_shipped THEN order_value ELSE 0 END) AS DECIMAL(38,2)) AS short_shipped_revenue,
               COUNT_IF(is_overdue_open) AS overdue_open_orders,
               CAST(SUM(CASE WHEN is_overdue_open THEN order_value ELSE 0 END) AS DECIMAL(38,2)) AS overdue_open_revenue
        FROM order_risk_flags r LEFT JOIN cur_customers c ON r.customer_id = c.customer_id
        GROUP BY ALL) a
  LEFT JOIN dim_sup d ON a.supplier_id = d.supplier_id
  LEFT JOIN dim_plant p ON a.plant_id = p.plant_id
),
kpi_headline_v AS (
SELECT
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(otif_count) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM mart_erp_otif), 0.0) AS erp_otif,
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(otif_count) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM mart_logistics_otif), 0.0) AS logistics_otif,
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(otif_count) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM mart_supplier_otif), 0.0) AS supplier_otif,
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(conflicted_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM mart_canonical_otif), 0.0) AS conflict_rate,
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(total_qty_shipped) / NULLIF(SUM(total_qty_ordered), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM mart_fill_rate), 0.0) AS fill_rate,
  COALESCE((SELECT CAST(ROUND(CAST(SUM(avg_lead_time_days * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM mart_lead_time), 0.0) AS avg_lead_time,
  COALESCE((SELECT CAST(SUM(revenue_at_risk) AS DECIMAL(38,2)) FROM mart_revenue_at_risk), 0) AS revenue_at_risk,
  COALESCE((SELECT CAST(SUM(total_order_value) AS DECIMAL(38,2)) FROM mart_revenue_at_risk), 0) AS total_order_value,
  COALESCE((SELECT 100.0 * CAST(SUM(revenue_at_risk) AS DOUBLE) / NULLIF(CAST(SUM(total_order_value) AS DOUBLE), 0) FROM mart_revenue_at_risk), 0.0) AS risk_pct,
  (SELECT COUNT(DISTINCT supplier_id) FROM mart_revenue_at_risk) AS active_suppliers
),
kpi_long_v AS (
  WITH m AS (
  SELECT 'erp_otif' AS metric, supplier_id, supplier_region, otif_count * 1.0 AS n, total_shipments * 1.0 AS d, 100.0 AS k FROM mart_erp_otif
  UNION ALL SELECT 'logistics_otif', supplier_id, supplier_region, otif_count, total_shipments, 100.0 FROM mart_logistics_otif
  UNION ALL SELECT 'supplier_otif', supplier_id, supplier_region, otif_count, total_shipments, 100.0 FROM mart_supplier_otif
  UNION ALL SELECT 'conflict_rate', supplier_id, supplier_region, conflicted_shipments, total_shipments, 100.0 FROM mart_canonical_otif
  UNION ALL SELECT 'fill_rate', supplier_id, supplier_region, total_qty_shipped, total_qty_ordered, 100.0 FROM mart_fill_rate
  UNION ALL SELECT 'lead_time', supplier_id, supplier_region, avg_lead_time_days * total_shipments, total_shipments, 1.0 FROM mart_lead_time
  UNION ALL SELECT 'risk_pct', supplier_id, supplier_region, CAST(revenue_at_risk AS DOUBLE), CAST(total_order_value AS DOUBLE), 100.0 FROM mart_revenue_at_risk
),
s AS (
  SELECT 'overall' AS scope, 'ALL' AS entity, metric, SUM(n) AS n, SUM(d) AS d, MAX(k) AS k FROM m GROUP BY metric
  UNION ALL SELECT 'supplier', supplier_id, metric, SUM(n), SUM(d), MAX(k) FROM m GROUP BY supplier_id, metric
  UNION ALL SELECT 'region', supplier_region, metric, SUM(n), SUM(d), MAX(k) FROM m GROUP BY supplier_region, metric
)
SELECT scope, entity, metric, CAST(ROUND(CAST(k * n / d AS DECIMAL(28,12)), 1) AS DOUBLE) AS value
FROM s WHERE entity IS NOT NULL AND d <> 0
),
top_suppliers_risk_v AS (
  WITH a AS (
  SELECT supplier_name, CAST(SUM(revenue_at_risk) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(SUM(total_order_value) AS DECIMAL(38,2)) AS total_order_value
  FROM mart_revenue_at_risk GROUP BY supplier_name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue_at_risk DESC, supplier_name ASC NULLS LAST) AS INTEGER) AS rank,
       supplier_name, revenue_at_risk, total_order_value
FROM a ORDER BY revenue_at_risk DESC, supplier_name ASC NULLS LAST LIMIT 10
),
otif_detail_v AS (
  WITH d AS (
  SELECT 'ERP' AS definition, SUM(otif_count) AS passed, SUM(total_shipments) AS total FROM mart_erp_otif
  UNION ALL SELECT 'LOGISTICS', SUM(otif_count), SUM(total_shipments) FROM mart_logistics_otif
  UNION ALL SELECT 'SUPPLIER', SUM(otif_count), SUM(total_shipments) FROM mart_supplier_otif
)
SELECT definition, CAST(COALESCE(passed, 0) AS BIGINT) AS passed, CAST(COALESCE(total, 0) AS BIGINT) AS total,
       CAST(ROUND(CAST(100.0 * passed / NULLIF(total, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS otif_rate
FROM d
),
fill_detail_v AS (
SELECT CAST(COALESCE(SUM(total_qty_ordered), 0) AS BIGINT) AS total_qty_ordered,
       CAST(COALESCE(SUM(total_qty_shipped), 0) AS BIGINT) AS total_qty_shipped,
       CAST(ROUND(CAST(100.0 * SUM(total_qty_shipped) / NULLIF(SUM(total_qty_ordered), 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS fill_rate,
       CAST(ROUND(CAST(100.0 * SUM(fully_filled_orders) / NULLIF(SUM(total_orders), 0) AS DECIMAL(28,12)), 2) AS DOUBLE) AS perfect_order_rate
FROM mart_fill_rate
),
lead_time_range_v AS (
SELECT CAST(ROUND(CAST(SUM(avg_lead_time_days * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS avg_lead_time,
       MIN(min_lead_time_days) AS min_lead_time, MAX(max_lead_time_days) AS max_lead_time
FROM mart_lead_time
),
supplier_otif_league_v AS (
  WITH a AS (
  SELECT supplier_name, supplier_region, CAST(SUM(total_shipments) AS BIGINT) AS shipments,
         CAST(ROUND(CAST(100.0 * SUM(otif_count) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS otif
  FROM mart_erp_otif GROUP BY ALL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY otif ASC NULLS LAST, supplier_name ASC NULLS LAST, supplier_region ASC NULLS LAST) AS INTEGER) AS rank,
       supplier_name, supplier_region, shipments, otif
FROM a
),
lead_time_by_region_v AS (
  WITH a AS (
  SELECT supplier_region, CAST(SUM(total_shipments) AS BIGINT) AS shipments,
         CAST(ROUND(CAST(SUM(avg_lead_time_days * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS avg_lead_time
  FROM mart_lead_time GROUP BY supplier_region
),
b AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY avg_lead_time IS NOT NULL ORDER BY avg_lead_time DESC, supplier_region ASC NULLS LAST) AS rs,
            ROW_NUMBER() OVER (PARTITION BY avg_lead_time IS NOT NULL ORDER BY avg_lead_time ASC, supplier_region ASC NULLS LAST) AS rf
  FROM a
)
SELECT supplier_region, shipments, avg_lead_time,
       avg_lead_time IS NOT NULL AND rs = 1 AS is_slowest, avg_lead_time IS NOT NULL AND rf = 1 AS is_fastest
FROM b
),
supplier_risk_profile_v AS (
  WITH a AS (
  SELECT supplier_id, supplier_name, supplier_region,
         CAST(SUM(total_orders) AS BIGINT) AS total_orders, CAST(SUM(total_order_value) AS DECIMAL(38,2)) AS total_order_value,
         CAST(SUM(at_risk_orders) AS BIGINT) AS at_risk_orders, CAST(SUM(revenue_at_risk) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(SUM(late_delivery_orders) AS BIGINT) AS late_delivery_orders, CAST(SUM(late_delivery_revenue) AS DECIMAL(38,2)) AS late_delivery_revenue,
         CAST(SUM(short_shipped_orders) AS BIGINT) AS short_shipped_orders, CAST(SUM(short_shipped_revenue) AS DECIMAL(38,2)) AS short_shipped_revenue,
         CAST(SUM(overdue_open_orders) AS BIGINT) AS overdue_open_orders, CAST(SUM(overdue_open_revenue) AS DECIMAL(38,2)) AS overdue_open_revenue
  FROM mart_revenue_at_risk GROUP BY ALL
)
SELECT *, COALESCE(CAST(ROUND(CAST(100.0 * CAST(revenue_at_risk AS DOUBLE) / NULLIF(CAST(total_order_value AS DOUBLE), 0) AS DECIMAL(28,12)), 1) AS DOUBLE), 0.0) AS risk_pct,
       CAST(total_order_value - revenue_at_risk AS DECIMAL(38,2)) AS safe_revenue
FROM a
)
