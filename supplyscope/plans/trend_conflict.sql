-- trend_conflict: monthly conflict share of delivered shipments.
WITH @BASE@
SELECT order_month, CAST(SUM(conflicted_shipments) AS BIGINT) AS conflicted_shipments,
       CAST(SUM(total_shipments) AS BIGINT) AS total_shipments,
       CAST(ROUND(CAST(100.0 * SUM(conflicted_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS conflict_rate
FROM mart_canonical_otif GROUP BY order_month
