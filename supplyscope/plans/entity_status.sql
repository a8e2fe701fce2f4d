-- entity_status: traffic-light status of each KPI per supplier and supplier region.
WITH @BASE@
SELECT scope, entity, metric, value,
  CASE
    WHEN metric IN ('erp_otif', 'logistics_otif', 'supplier_otif') THEN
      CASE WHEN value < 30 THEN 'critical' WHEN value < 70 THEN 'warning' ELSE 'healthy' END
    WHEN metric = 'conflict_rate' THEN
      CASE WHEN value > 50 THEN 'critical' WHEN value > 25 THEN 'warning' ELSE 'healthy' END
    WHEN metric = 'risk_pct' THEN
      CASE WHEN value > 70 THEN 'critical' WHEN value > 40 THEN 'warning' ELSE 'healthy' END
    WHEN metric = 'fill_rate' THEN CASE WHEN value > 95 THEN 'healthy' ELSE 'warning' END
    ELSE CASE WHEN value < 15 THEN 'healthy' ELSE 'warning' END
  END AS status
FROM kpi_long_v WHERE scope IN ('supplier', 'region')
