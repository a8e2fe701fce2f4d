-- entity_alerts: suppliers below 40 OTIF (naming the worst) and regions above 15 lead days.
WITH @BASE@,
low AS (SELECT * FROM supplier_otif_league_v WHERE otif < 40)
SELECT 'supplier_otif' AS alert, 'warning' AS severity, arg_min_null(supplier_name, rank) AS entity,
       arg_min_null(otif, rank) AS value, COUNT(*) AS affected
FROM low HAVING COUNT(*) > 0
UNION ALL
SELECT 'regional_lead_time', 'info', supplier_region, avg_lead_time, CAST(1 AS BIGINT)
FROM lead_time_by_region_v WHERE avg_lead_time > 15
