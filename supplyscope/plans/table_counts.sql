-- table_counts: stored tables and built marts with layer, kind and row count.
WITH @BASE@
SELECT 'Bronze' AS layer, 'purchase_orders' AS table_name, 'table' AS kind, COUNT(*) AS row_count FROM purchase_orders
UNION ALL
SELECT 'Bronze' AS layer, 'shipments' AS table_name, 'table' AS kind, COUNT(*) AS row_count FROM shipments
UNION ALL
SELECT 'Bronze' AS layer, 'suppliers' AS table_name, 'table' AS kind, COUNT(*) AS row_count FROM suppliers
UNION ALL
SELECT 'Bronze' AS layer, 'parts' AS table_name, 'table' AS kind, COUNT(*) AS row_count FROM parts
UNION ALL
SELECT 'Bronze' AS layer, 'customers' AS table_name, 'table' AS kind, COUNT(*) AS row_count FROM customers
UNION ALL
SELECT 'Bronze' AS layer, 'plants' AS table_name, 'table' AS kind, COUNT(*) AS row_count FROM plants
UNION ALL
SELECT 'Bronze' AS layer, 'questions' AS table_name, 'table' AS kind, COUNT(*) AS row_count FROM questions
UNION ALL
SELECT 'Silver', 'metric_registry', 'table', COUNT(*) FROM metric_registry
UNION ALL
SELECT 'Silver', 'entity_types', 'table', COUNT(*) FROM entity_types
UNION ALL
SELECT 'Silver', 'relationship_types', 'table', COUNT(*) FROM relationship_types
UNION ALL
SELECT 'Silver', 'lineage_nodes', 'table', COUNT(*) FROM lineage_nodes
UNION ALL
SELECT 'Silver', 'lineage_edges', 'table', COUNT(*) FROM lineage_edges
UNION ALL
SELECT 'Gold', 'mart_erp_otif', 'view', COUNT(*) FROM mart_erp_otif
UNION ALL
SELECT 'Gold', 'mart_logistics_otif', 'view', COUNT(*) FROM mart_logistics_otif
UNION ALL
SELECT 'Gold', 'mart_supplier_otif', 'view', COUNT(*) FROM mart_supplier_otif
UNION ALL
SELECT 'Gold', 'mart_canonical_otif', 'view', COUNT(*) FROM mart_canonical_otif
UNION ALL
SELECT 'Gold', 'mart_lead_time', 'view', COUNT(*) FROM mart_lead_time
UNION ALL
SELECT 'Gold', 'mart_fill_rate', 'view', COUNT(*) FROM mart_fill_rate
UNION ALL
SELECT 'Gold', 'mart_revenue_at_risk', 'view', COUNT(*) FROM mart_revenue_at_risk
