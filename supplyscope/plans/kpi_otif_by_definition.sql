-- kpi_otif_by_definition: OTIF per definition with spread against ERP.
WITH @BASE@,
d AS (
  SELECT 'ERP' AS definition, SUM(otif_count) AS passed, SUM(total_shipments) AS total FROM mart_erp_otif
  UNION ALL SELECT 'LOGISTICS', SUM(otif_count), SUM(total_shipments) FROM mart_logistics_otif
  UNION ALL SELECT 'SUPPLIER', SUM(otif_count), SUM(total_shipments) FROM mart_supplier_otif
),
r AS (
  SELECT definition, CAST(COALESCE(passed, 0) AS BIGINT) AS passed, CAST(COALESCE(total, 0) AS BIGINT) AS total,
         CAST(ROUND(CAST(100.0 * passed / NULLIF(total, 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS otif_rate
  FROM d
)
SELECT r.definition, r.passed, r.total, r.otif_rate,
       CAST(ROUND(CAST(r.otif_rate - e.otif_rate AS DECIMAL(28,12)), 1) AS DOUBLE) AS spread_vs_erp
FROM r CROSS JOIN (SELECT otif_rate FROM r WHERE definition = 'ERP') e
