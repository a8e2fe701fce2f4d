-- portfolio_totals: grand totals of the supplier risk profile.
WITH @BASE@,
a AS (
  SELECT COUNT(DISTINCT supplier_id) AS suppliers,
         CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
         CAST(COALESCE(SUM(total_order_value), 0) AS DECIMAL(38,2)) AS total_order_value,
         CAST(COALESCE(SUM(at_risk_orders), 0) AS BIGINT) AS at_risk_orders,
         CAST(COALESCE(SUM(revenue_at_risk), 0) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(COALESCE(SUM(late_delivery_revenue), 0) AS DECIMAL(38,2)) AS late_delivery_revenue,
         CAST(COALESCE(SUM(short_shipped_revenue), 0) AS DECIMAL(38,2)) AS short_shipped_revenue,
         CAST(COALESCE(SUM(overdue_open_revenue), 0) AS DECIMAL(38,2)) AS overdue_open_revenue
  FROM mart_revenue_at_risk
)
SELECT *, COALESCE(CAST(ROUND(CAST(100.0 * CAST(revenue_at_risk AS DOUBLE) / NULLIF(CAST(total_order_value AS DOUBLE), 0) AS DECIMAL(28,12)), 1) AS DOUBLE), 0.0) AS risk_pct,
       CAST(total_order_value - revenue_at_risk AS DECIMAL(38,2)) AS safe_revenue
FROM a
