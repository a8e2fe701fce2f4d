WITH versions AS (
  SELECT * FROM purchase_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id, updated_at ORDER BY
    customer_id DESC NULLS LAST, part_id DESC NULLS LAST, supplier_id DESC NULLS LAST, plant_id DESC NULLS LAST,
    order_date DESC NULLS LAST, promised_delivery_date DESC NULLS LAST, supplier_commitment_date DESC NULLS LAST,
    quantity_ordered DESC NULLS LAST, unit_price DESC NULLS LAST, order_status DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1
),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at NULLS FIRST) AS n FROM versions
)
SELECT v.* EXCLUDE (n), later.updated_at AS valid_to,
       CASE WHEN v.n > 1 THEN concat_ws(',',
         CASE WHEN v.customer_id IS DISTINCT FROM e.customer_id THEN 'customer_id' END,
         CASE WHEN v.part_id IS DISTINCT FROM e.part_id THEN 'part_id' END,
         CASE WHEN v.supplier_id IS DISTINCT FROM e.supplier_id THEN 'supplier_id' END,
         CASE WHEN v.plant_id IS DISTINCT FROM e.plant_id THEN 'plant_id' END,
         CASE WHEN v.order_date IS DISTINCT FROM e.order_date THEN 'order_date' END,
         CASE WHEN v.promised_delivery_date IS DISTINCT FROM e.promised_delivery_date THEN 'promised_delivery_date' END,
         CASE WHEN v.supplier_commitment_date IS DISTINCT FROM e.supplier_commitment_date THEN 'supplier_commitment_date' END,
         CASE WHEN v.quantity_ordered IS DISTINCT FROM e.quantity_ordered THEN 'quantity_ordered' END,
         CASE WHEN v.unit_price IS DISTINCT FROM e.unit_price THEN 'unit_price' END,
         CASE WHEN v.order_status IS DISTINCT FROM e.order_status THEN 'order_status' END,
         CASE WHEN v.created_at IS DISTINCT FROM e.created_at THEN 'created_at' END) END AS changed_columns
FROM numbered v LEFT JOIN numbered e ON e.order_id = v.order_id AND e.n = v.n - 1
LEFT JOIN numbered later ON later.order_id = v.order_id AND later.n = v.n + 1
