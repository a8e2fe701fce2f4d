-- risk_concentration: top five suppliers by revenue at risk with shares.
WITH @BASE@,
a AS (
  SELECT supplier_id, supplier_name, supplier_region,
         CAST(SUM(revenue_at_risk) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(SUM(total_order_value) AS DOUBLE) AS tov
  FROM mart_revenue_at_risk WHERE supplier_id IS NOT NULL GROUP BY ALL
),
t AS (SELECT CAST(SUM(revenue_at_risk) AS DOUBLE) AS all_rar FROM a),
r AS (
  SELECT a.*, ROW_NUMBER() OVER (ORDER BY revenue_at_risk DESC, supplier_id) AS rn,
         100.0 * CAST(revenue_at_risk AS DOUBLE) / NULLIF(t.all_rar, 0) AS share
  FROM a CROSS JOIN t
)
SELECT CAST(rn AS INTEGER) AS rank, supplier_id, supplier_name, supplier_region, revenue_at_risk,
       CAST(ROUND(CAST(100.0 * CAST(revenue_at_risk AS DOUBLE) / NULLIF(tov, 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS risk_pct,
       CAST(ROUND(CAST(share AS DECIMAL(28,12)), 1) AS DOUBLE) AS share_pct,
       CAST(ROUND(CAST(SUM(share) OVER (ORDER BY rn) AS DECIMAL(28,12)), 1) AS DOUBLE) AS cumulative_share_pct
FROM r WHERE rn <= 5
