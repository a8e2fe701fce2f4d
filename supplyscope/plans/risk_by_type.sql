-- risk_by_type: revenue at risk and order counts per risk type.
WITH @BASE@,
s AS (
  SELECT COALESCE(SUM(late_delivery_orders), 0) AS lo, COALESCE(SUM(late_delivery_revenue), 0) AS lr,
         COALESCE(SUM(short_shipped_orders), 0) AS so, COALESCE(SUM(short_shipped_revenue), 0) AS sr,
         COALESCE(SUM(overdue_open_orders), 0) AS oo, COALESCE(SUM(overdue_open_revenue), 0) AS orv
  FROM mart_revenue_at_risk
)
SELECT 'LATE_DELIVERY' AS risk_type, CAST(lo AS BIGINT) AS orders, CAST(lr AS DECIMAL(38,2)) AS revenue FROM s
UNION ALL SELECT 'SHORT_SHIPPED', CAST(so AS BIGINT), CAST(sr AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'OVERDUE_OPEN', CAST(oo AS BIGINT), CAST(orv AS DECIMAL(38,2)) FROM s
