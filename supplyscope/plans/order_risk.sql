-- order_risk: order-grain risk flags (definition in base_views.sql).
WITH @BASE@
SELECT order_id, supplier_id, plant_id, customer_id, order_month, order_status, order_value,
       shipment_count, total_shipped, latest_delivery_date, is_late_delivery, is_short_shipped,
       is_overdue_open, is_at_risk
FROM order_risk_flags
