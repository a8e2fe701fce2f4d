-- filter_options: sorted distinct dashboard filter choices, null shown as Unknown.
WITH @BASE@,
o AS (
  SELECT DISTINCT 'supplier_name' AS column_name, COALESCE(supplier_name, 'Unknown') AS option FROM mart_erp_otif
  UNION SELECT DISTINCT 'supplier_region', COALESCE(supplier_region, 'Unknown') FROM mart_erp_otif
  UNION SELECT DISTINCT 'customer_segment', COALESCE(customer_segment, 'Unknown') FROM mart_erp_otif
  UNION SELECT DISTINCT 'plant_name', COALESCE(plant_name, 'Unknown') FROM mart_erp_otif
)
SELECT column_name, option,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY option) AS INTEGER) AS position
FROM o
