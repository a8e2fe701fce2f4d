-- stream_shipment_scores: the batch scoring of every current shipment.
WITH @BASE@
SELECT shipment_id, order_id, supplier_id, plant_id, customer_id, order_month, order_status,
       on_time_erp, on_time_logistics, on_time_supplier, in_full, otif_erp, otif_logistics,
       otif_supplier, conflicted, lead_time_days
FROM scored_flags
