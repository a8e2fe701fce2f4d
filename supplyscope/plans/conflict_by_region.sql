-- conflict_by_region: per supplier region conflict rate and on-time spread.
WITH @BASE@,
a AS (
  SELECT supplier_region,
         CAST(SUM(total_shipments) AS BIGINT) AS shipments, CAST(SUM(conflicted_shipments) AS BIGINT) AS conflicted,
         CAST(ROUND(CAST(SUM(on_time_rate_erp * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS erp_on_time,
         CAST(ROUND(CAST(SUM(on_time_rate_supplier * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS supplier_on_time
  FROM mart_canonical_otif GROUP BY supplier_region
)
SELECT supplier_region, shipments, conflicted,
       CAST(ROUND(CAST(100.0 * conflicted / NULLIF(shipments, 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS conflict_rate,
       erp_on_time, supplier_on_time,
       CAST(ROUND(CAST(supplier_on_time - erp_on_time AS DECIMAL(28,12)), 1) AS DOUBLE) AS spread
FROM a
