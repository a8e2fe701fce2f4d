-- trend_lead_time: monthly weighted average lead time.
WITH @BASE@
SELECT order_month,
       CAST(ROUND(CAST(SUM(avg_lead_time_days * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS avg_lead_time,
       CAST(SUM(total_shipments) AS BIGINT) AS total_shipments
FROM mart_lead_time GROUP BY order_month
