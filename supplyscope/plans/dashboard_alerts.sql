-- dashboard_alerts: high conflict, high revenue risk, worst supplier, very low ERP OTIF.
WITH @BASE@,
h AS (SELECT * FROM kpi_headline_v)
SELECT 'conflict' AS alert, 'danger' AS severity, CAST(NULL AS VARCHAR) AS entity, conflict_rate AS value FROM h WHERE conflict_rate > 50
UNION ALL SELECT 'revenue_risk', 'danger', NULL, risk_pct FROM h WHERE risk_pct > 70
UNION ALL SELECT 'erp_otif', 'warning', NULL, erp_otif FROM h WHERE erp_otif < 30
UNION ALL SELECT 'worst_supplier', 'warning', supplier_name, CAST(revenue_at_risk AS DOUBLE) FROM top_suppliers_risk_v WHERE rank = 1
