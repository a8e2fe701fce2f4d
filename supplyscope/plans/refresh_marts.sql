-- refresh_marts: row count of every table the nightly build writes.
WITH @BASE@
SELECT 'shipment_scores' AS table_name, COUNT(*) AS row_count FROM scored_flags
UNION ALL
SELECT 'order_fill', COUNT(*) FROM order_fill
UNION ALL
SELECT 'order_risk', COUNT(*) FROM order_risk_flags
UNION ALL
SELECT 'mart_erp_otif', COUNT(*) FROM mart_erp_otif
UNION ALL
SELECT 'mart_logistics_otif', COUNT(*) FROM mart_logistics_otif
UNION ALL
SELECT 'mart_supplier_otif', COUNT(*) FROM mart_supplier_otif
UNION ALL
SELECT 'mart_canonical_otif', COUNT(*) FROM mart_canonical_otif
UNION ALL
SELECT 'mart_lead_time', COUNT(*) FROM mart_lead_time
UNION ALL
SELECT 'mart_fill_rate', COUNT(*) FROM mart_fill_rate
UNION ALL
SELECT 'mart_revenue_at_risk', COUNT(*) FROM mart_revenue_at_risk
