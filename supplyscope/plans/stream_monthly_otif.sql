-- stream_monthly_otif: monthly ERP OTIF per supplier over current delivered shipments.
WITH @BASE@
SELECT order_month, supplier_id, COUNT(*) AS total_shipments, COUNT_IF(otif_erp) AS otif_count,
       CAST(ROUND(CAST(100.0 * COUNT_IF(otif_erp) / COUNT(*) AS DECIMAL(28,12)), 2) AS DOUBLE) AS otif_rate
FROM delivered GROUP BY order_month, supplier_id
