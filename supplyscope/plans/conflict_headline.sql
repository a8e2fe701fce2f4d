-- conflict_headline: overall conflict figures with weighted rates.
WITH @BASE@,
a AS (
  SELECT CAST(COALESCE(SUM(conflicted_shipments), 0) AS BIGINT) AS conflicted,
         CAST(COALESCE(SUM(total_shipments), 0) AS BIGINT) AS total,
         CAST(ROUND(CAST(SUM(otif_rate_canonical * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS erp_otif,
         CAST(ROUND(CAST(SUM(on_time_rate_logistics * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS logistics_on_time,
         CAST(ROUND(CAST(SUM(on_time_rate_supplier * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS supplier_on_time
  FROM mart_canonical_otif
)
SELECT CAST(ROUND(CAST(100.0 * conflicted / NULLIF(total, 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS conflict_rate,
       conflicted, total, erp_otif, logistics_on_time, supplier_on_time,
       CAST(ROUND(CAST(supplier_on_time - erp_otif AS DECIMAL(28,12)), 1) AS DOUBLE) AS headline_spread
FROM a
