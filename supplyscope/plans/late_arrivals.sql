-- late_arrivals: stored rows stamped after their month closed, per table and month.
WITH @BASE@,
o AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, created_at, updated_at FROM purchase_orders
),
s AS (
  SELECT CAST(date_trunc('month', ship_date) AS DATE) AS month, created_at, updated_at FROM shipments
),
u AS (
  SELECT 'purchase_orders' AS table_name, month,
         COALESCE(created_at >= CAST(month + INTERVAL 2 MONTH AS TIMESTAMP), FALSE)
         OR COALESCE(updated_at >= CAST(month + INTERVAL 2 MONTH AS TIMESTAMP), FALSE) AS late FROM o
  UNION ALL
  SELECT 'shipments', month,
         COALESCE(created_at >= CAST(month + INTERVAL 2 MONTH AS TIMESTAMP), FALSE)
         OR COALESCE(updated_at >= CAST(month + INTERVAL 2 MONTH AS TIMESTAMP), FALSE) FROM s
)
SELECT table_name, month, COUNT(*) AS rows, COUNT_IF(late) AS late_rows,
       CAST(ROUND(CAST(100.0 * COUNT_IF(late) / COUNT(*) AS DECIMAL(28,12)), 2) AS DOUBLE) AS late_pct
FROM u GROUP BY table_name, month
