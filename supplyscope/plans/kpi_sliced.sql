-- kpi_sliced: executive KPIs over supplier regions APAC and NA and Enterprise customers.
WITH @BASE@,
e AS (SELECT * FROM mart_erp_otif WHERE supplier_region IN ('APAC', 'NA') AND customer_segment IN ('Enterprise')),
l AS (SELECT * FROM mart_logistics_otif WHERE supplier_region IN ('APAC', 'NA') AND customer_segment IN ('Enterprise')),
s AS (SELECT * FROM mart_supplier_otif WHERE supplier_region IN ('APAC', 'NA') AND customer_segment IN ('Enterprise')),
c AS (SELECT * FROM mart_canonical_otif WHERE supplier_region IN ('APAC', 'NA') AND customer_segment IN ('Enterprise')),
f AS (SELECT * FROM mart_fill_rate WHERE supplier_region IN ('APAC', 'NA') AND customer_segment IN ('Enterprise')),
t AS (SELECT * FROM mart_lead_time WHERE supplier_region IN ('APAC', 'NA') AND customer_segment IN ('Enterprise')),
r AS (SELECT * FROM mart_revenue_at_risk WHERE supplier_region IN ('APAC', 'NA') AND customer_segment IN ('Enterprise'))
SELECT
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(otif_count) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM e), 0.0) AS erp_otif,
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(otif_count) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM l), 0.0) AS logistics_otif,
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(otif_count) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM s), 0.0) AS supplier_otif,
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(conflicted_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM c), 0.0) AS conflict_rate,
  COALESCE((SELECT CAST(ROUND(CAST(100.0 * SUM(total_qty_shipped) / NULLIF(SUM(total_qty_ordered), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM f), 0.0) AS fill_rate,
  COALESCE((SELECT CAST(ROUND(CAST(SUM(avg_lead_time_days * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) FROM t), 0.0) AS avg_lead_time,
  COALESCE((SELECT CAST(SUM(revenue_at_risk) AS DECIMAL(38,2)) FROM r), 0) AS revenue_at_risk,
  COALESCE((SELECT CAST(SUM(total_order_value) AS DECIMAL(38,2)) FROM r), 0) AS total_order_value,
  COALESCE((SELECT 100.0 * CAST(SUM(revenue_at_risk) AS DOUBLE) / NULLIF(CAST(SUM(total_order_value) AS DOUBLE), 0) FROM r), 0.0) AS risk_pct,
  (SELECT COUNT(DISTINCT supplier_id) FROM r) AS active_suppliers
