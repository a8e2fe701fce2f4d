-- value_vs_risk: supplier order value against at-risk rate and the portfolio rate.
WITH @BASE@,
p AS (SELECT CAST(ROUND(CAST(100.0 * SUM(at_risk_orders) / NULLIF(SUM(total_orders), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS portfolio_at_risk_rate FROM mart_revenue_at_risk),
a AS (
  SELECT supplier_id, supplier_name, supplier_region,
         CAST(SUM(total_order_value) AS DECIMAL(38,2)) AS total_order_value,
         CAST(ROUND(CAST(100.0 * SUM(at_risk_orders) / NULLIF(SUM(total_orders), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS at_risk_rate
  FROM mart_revenue_at_risk GROUP BY ALL
)
SELECT a.*, p.portfolio_at_risk_rate, COALESCE(a.at_risk_rate > p.portfolio_at_risk_rate, FALSE) AS above_average
FROM a CROSS JOIN p
