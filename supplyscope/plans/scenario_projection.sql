-- scenario_projection: headline KPIs under the modest, target and stretch scenarios.
WITH @BASE@,
h AS (SELECT * FROM kpi_headline_v),
sc AS (SELECT * FROM (VALUES ('modest', 5.0, 10.0, 10.0, 2.0), ('target', 15.0, 25.0, 20.0, 4.0),
                             ('stretch', 30.0, 50.0, 35.0, 8.0)) v(scenario, d, c, r, f)),
j AS (
  SELECT sc.*, h.*, LEAST(erp_otif + d, 100.0) AS o2,
         CASE WHEN erp_otif >= 100 THEN 0.0
              ELSE CAST(revenue_at_risk AS DOUBLE) * (100.0 - LEAST(erp_otif + d, 100.0)) / (100.0 - erp_otif) END AS r2
  FROM sc CROSS JOIN h
),
m AS (
  SELECT scenario, 'erp_otif' AS metric, erp_otif AS baseline, o2 AS projected FROM j
  UNION ALL SELECT scenario, 'conflict_rate', conflict_rate, GREATEST(conflict_rate - c, 0.0) FROM j
  UNION ALL SELECT scenario, 'lead_time', avg_lead_time, avg_lead_time * (1.0 - r / 100.0) FROM j
  UNION ALL SELECT scenario, 'fill_rate', fill_rate, LEAST(fill_rate + f, 100.0) FROM j
  UNION ALL SELECT scenario, 'revenue_at_risk', CAST(revenue_at_risk AS DOUBLE), r2 FROM j
  UNION ALL SELECT scenario, 'risk_pct', risk_pct,
                   CASE WHEN CAST(total_order_value AS DOUBLE) = 0 THEN 0.0 ELSE 100.0 * r2 / CAST(total_order_value AS DOUBLE) END FROM j
)
SELECT scenario, metric, CAST(baseline AS DOUBLE) AS baseline, CAST(projected AS DOUBLE) AS projected,
       CAST(projected - baseline AS DOUBLE) AS delta,
       CASE WHEN (CASE WHEN metric IN ('conflict_rate', 'lead_time', 'revenue_at_risk', 'risk_pct') THEN baseline - projected ELSE projected - baseline END) > 0 THEN 'improvement'
            WHEN (CASE WHEN metric IN ('conflict_rate', 'lead_time', 'revenue_at_risk', 'risk_pct') THEN baseline - projected ELSE projected - baseline END) < 0 THEN 'decline'
            ELSE 'unchanged' END AS label
FROM m
