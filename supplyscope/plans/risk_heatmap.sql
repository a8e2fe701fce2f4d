-- risk_heatmap: risk percentage per supplier region and customer segment.
WITH @BASE@
SELECT supplier_region,
  CAST(ROUND(CAST(100.0 * CAST(SUM(revenue_at_risk) FILTER (WHERE customer_segment = 'Enterprise') AS DOUBLE) / NULLIF(CAST(SUM(total_order_value) FILTER (WHERE customer_segment = 'Enterprise') AS DOUBLE), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS enterprise,
  CAST(ROUND(CAST(100.0 * CAST(SUM(revenue_at_risk) FILTER (WHERE customer_segment = 'SMB') AS DOUBLE) / NULLIF(CAST(SUM(total_order_value) FILTER (WHERE customer_segment = 'SMB') AS DOUBLE), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS smb,
  CAST(ROUND(CAST(100.0 * CAST(SUM(revenue_at_risk) FILTER (WHERE customer_segment = 'Government') AS DOUBLE) / NULLIF(CAST(SUM(total_order_value) FILTER (WHERE customer_segment = 'Government') AS DOUBLE), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS government
FROM mart_revenue_at_risk GROUP BY supplier_region
