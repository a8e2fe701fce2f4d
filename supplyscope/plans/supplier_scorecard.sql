-- supplier_scorecard: every headline KPI per supplier side by side.
WITH @BASE@,
w AS (
  SELECT entity AS supplier_id,
         MAX(value) FILTER (WHERE metric = 'erp_otif') AS erp_otif,
         MAX(value) FILTER (WHERE metric = 'logistics_otif') AS logistics_otif,
         MAX(value) FILTER (WHERE metric = 'supplier_otif') AS supplier_otif,
         MAX(value) FILTER (WHERE metric = 'conflict_rate') AS conflict_rate,
         MAX(value) FILTER (WHERE metric = 'fill_rate') AS fill_rate,
         MAX(value) FILTER (WHERE metric = 'lead_time') AS avg_lead_time,
         MAX(value) FILTER (WHERE metric = 'risk_pct') AS risk_pct
  FROM kpi_long_v WHERE scope = 'supplier' GROUP BY entity
),
r AS (
  SELECT supplier_id, CAST(SUM(revenue_at_risk) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(SUM(total_order_value) AS DECIMAL(38,2)) AS total_order_value
  FROM mart_revenue_at_risk WHERE supplier_id IS NOT NULL GROUP BY supplier_id
),
j AS (SELECT COALESCE(w.supplier_id, r.supplier_id) AS supplier_id, w.*, r.revenue_at_risk, r.total_order_value
      FROM w FULL JOIN r ON w.supplier_id = r.supplier_id)
SELECT j.supplier_id, s.supplier_name, s.region AS supplier_region, erp_otif, logistics_otif, supplier_otif,
       conflict_rate, fill_rate, avg_lead_time, risk_pct,
       COALESCE(revenue_at_risk, 0) AS revenue_at_risk, COALESCE(total_order_value, 0) AS total_order_value
FROM j LEFT JOIN cur_suppliers s ON j.supplier_id = s.supplier_id
