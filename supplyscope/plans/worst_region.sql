-- worst_region: supplier region with the highest revenue at risk.
WITH @BASE@
SELECT supplier_region, CAST(SUM(revenue_at_risk) AS DECIMAL(38,2)) AS revenue_at_risk,
       CAST(ROUND(CAST(100.0 * CAST(SUM(revenue_at_risk) AS DOUBLE) / NULLIF(CAST(SUM(total_order_value) AS DOUBLE), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS risk_pct
FROM mart_revenue_at_risk GROUP BY supplier_region
ORDER BY SUM(revenue_at_risk) DESC, supplier_region ASC NULLS LAST LIMIT 1
