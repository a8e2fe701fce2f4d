-- spread_quartiles: five-number summary of supplier spread per region.
WITH @BASE@,
a AS (
  SELECT supplier_id, supplier_name, supplier_region, reliability_score,
         CAST(ROUND(CAST(SUM(on_time_rate_erp * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS e,
         CAST(ROUND(CAST(SUM(on_time_rate_supplier * total_shipments) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS s
  FROM mart_canonical_otif GROUP BY ALL
),
b AS (SELECT supplier_region, CAST(ROUND(CAST(s - e AS DECIMAL(28,12)), 1) AS DOUBLE) AS spread FROM a)
SELECT supplier_region, COUNT(*) AS suppliers,
       quantile_cont(spread, 0.0) AS min_spread, quantile_cont(spread, 0.25) AS q1_spread,
       quantile_cont(spread, 0.5) AS median_spread, quantile_cont(spread, 0.75) AS q3_spread,
       quantile_cont(spread, 1.0) AS max_spread
FROM b WHERE spread IS NOT NULL GROUP BY supplier_region
