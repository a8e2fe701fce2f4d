-- risk_trend_long: monthly revenue at risk by type in long form.
WITH @BASE@,
s AS (
  SELECT order_month, SUM(late_delivery_orders) AS lo, SUM(late_delivery_revenue) AS lr,
         SUM(short_shipped_orders) AS so, SUM(short_shipped_revenue) AS sr,
         SUM(overdue_open_orders) AS oo, SUM(overdue_open_revenue) AS orv
  FROM mart_revenue_at_risk GROUP BY order_month
)
SELECT order_month, 'Late Delivery' AS risk_type, CAST(lo AS BIGINT) AS orders, CAST(lr AS DECIMAL(38,2)) AS revenue FROM s
UNION ALL SELECT order_month, 'Short Shipped', CAST(so AS BIGINT), CAST(sr AS DECIMAL(38,2)) FROM s
UNION ALL SELECT order_month, 'Overdue Open', CAST(oo AS BIGINT), CAST(orv AS DECIMAL(38,2)) FROM s
