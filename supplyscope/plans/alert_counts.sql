-- alert_counts: portfolio and entity alerts per severity.
WITH @BASE@,
h AS (SELECT * FROM kpi_headline_v),
t AS (
  SELECT CASE WHEN conflict_rate > 50 THEN 'danger' WHEN conflict_rate > 40 THEN 'warning' END AS severity FROM h
  UNION ALL SELECT CASE WHEN risk_pct > 70 THEN 'danger' WHEN risk_pct > 56 THEN 'warning' END FROM h
  UNION ALL SELECT CASE WHEN erp_otif < 40 THEN 'danger' END FROM h
  UNION ALL SELECT CASE WHEN avg_lead_time > 15 THEN 'warning' END FROM h
  UNION ALL SELECT CASE WHEN fill_rate < 95 THEN 'warning' ELSE 'info' END FROM h
  UNION ALL SELECT 'warning' FROM (SELECT COUNT(*) n FROM supplier_otif_league_v WHERE otif < 40) WHERE n > 0
  UNION ALL SELECT 'info' FROM lead_time_by_region_v WHERE avg_lead_time > 15
),
levels AS (SELECT * FROM (VALUES ('danger'), ('warning'), ('info')) v(severity))
SELECT l.severity, (SELECT COUNT(*) FROM t WHERE t.severity = l.severity) AS alerts FROM levels l
