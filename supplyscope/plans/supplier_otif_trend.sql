-- supplier_otif_trend: monthly ERP OTIF per supplier and change against its previous month.
WITH @BASE@,
m AS (
  SELECT supplier_id, order_month, CAST(SUM(total_shipments) AS BIGINT) AS shipments,
         CAST(ROUND(CAST(100.0 * SUM(otif_count) / NULLIF(SUM(total_shipments), 0) AS DECIMAL(28,12)), 1) AS DOUBLE) AS otif
  FROM mart_erp_otif GROUP BY supplier_id, order_month
)
SELECT supplier_id, order_month, shipments, otif,
       LAG(otif) OVER (PARTITION BY supplier_id ORDER BY order_month) AS previous_otif,
       CAST(ROUND(CAST(otif - LAG(otif) OVER (PARTITION BY supplier_id ORDER BY order_month) AS DECIMAL(28,12)), 1) AS DOUBLE) AS change_pts
FROM m
