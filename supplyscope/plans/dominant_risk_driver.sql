-- dominant_risk_driver: risk type with the most revenue at risk, per supplier and overall.
WITH @BASE@,
p AS (
  SELECT supplier_id AS scope_id, late_delivery_revenue AS l, short_shipped_revenue AS s, overdue_open_revenue AS o
  FROM supplier_risk_profile_v
  UNION ALL
  SELECT 'ALL', CAST(COALESCE(SUM(late_delivery_revenue), 0) AS DECIMAL(38,2)),
         CAST(COALESCE(SUM(short_shipped_revenue), 0) AS DECIMAL(38,2)),
         CAST(COALESCE(SUM(overdue_open_revenue), 0) AS DECIMAL(38,2)) FROM supplier_risk_profile_v
)
SELECT scope_id,
  CASE WHEN l >= s AND l >= o THEN 'late_delivery' WHEN s >= o THEN 'short_shipped' ELSE 'overdue_open' END AS driver,
  CAST(CASE WHEN l >= s AND l >= o THEN l WHEN s >= o THEN s ELSE o END AS DECIMAL(38,2)) AS driver_revenue
FROM p
