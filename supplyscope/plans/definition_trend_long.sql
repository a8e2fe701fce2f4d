-- definition_trend_long: monthly on-time rate per definition and conflict rate.
WITH @BASE@,
a AS (
  SELECT order_month,
         CAST(ROUND(CAST(SUM(on_time_rate_erp * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS e,
         CAST(ROUND(CAST(SUM(on_time_rate_logistics * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS l,
         CAST(ROUND(CAST(SUM(on_time_rate_supplier * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS s,
         CAST(ROUND(CAST(100.0 * SUM(conflicted_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS conflict_rate
  FROM mart_canonical_otif GROUP BY order_month
)
SELECT order_month, 'ERP' AS definition, e AS on_time_rate, conflict_rate FROM a
UNION ALL SELECT order_month, 'Logistics', l, conflict_rate FROM a
UNION ALL SELECT order_month, 'Supplier', s, conflict_rate FROM a
