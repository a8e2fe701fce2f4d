-- region_risk_profile: per supplier region risk totals, ranked by revenue at risk.
WITH @BASE@,
a AS (
  SELECT supplier_region, CAST(SUM(total_orders) AS BIGINT) AS total_orders,
         CAST(SUM(total_order_value) AS DECIMAL(38,2)) AS total_order_value,
         CAST(SUM(revenue_at_risk) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(SUM(late_delivery_revenue) AS DECIMAL(38,2)) AS late_delivery_revenue,
         CAST(SUM(short_shipped_revenue) AS DECIMAL(38,2)) AS short_shipped_revenue,
         CAST(SUM(overdue_open_revenue) AS DECIMAL(38,2)) AS overdue_open_revenue
  FROM mart_revenue_at_risk GROUP BY supplier_region
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue_at_risk DESC, supplier_region ASC NULLS LAST) AS INTEGER) AS rank, *,
       CAST(ROUND(CAST(100.0 * CAST(revenue_at_risk AS DOUBLE) / NULLIF(CAST(total_order_value AS DOUBLE), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS risk_pct
FROM a
