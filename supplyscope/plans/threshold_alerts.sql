-- threshold_alerts: portfolio alerts at default thresholds, warning at 80 percent.
WITH @BASE@,
h AS (SELECT * FROM kpi_headline_v),
a AS (
  SELECT 'conflict' AS alert, CASE WHEN conflict_rate > 50 THEN 'danger' WHEN conflict_rate > 40 THEN 'warning' END AS severity,
         conflict_rate AS value, 50.0 AS threshold FROM h
  UNION ALL SELECT 'revenue_risk', CASE WHEN risk_pct > 70 THEN 'danger' WHEN risk_pct > 56 THEN 'warning' END, risk_pct, 70.0 FROM h
  UNION ALL SELECT 'erp_otif', CASE WHEN erp_otif < 40 THEN 'danger' END, erp_otif, 40.0 FROM h
  UNION ALL SELECT 'lead_time', CASE WHEN avg_lead_time > 15 THEN 'warning' END, avg_lead_time, 15.0 FROM h
  UNION ALL SELECT 'fill_rate', CASE WHEN fill_rate < 95 THEN 'warning' ELSE 'info' END, fill_rate, 95.0 FROM h
)
SELECT alert, severity, CAST(value AS DOUBLE) AS value, CAST(threshold AS DOUBLE) AS threshold
FROM a WHERE severity IS NOT NULL
